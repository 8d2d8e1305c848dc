"""Readers and writers: snapshot scans, ranking exports, pages, table stores."""
