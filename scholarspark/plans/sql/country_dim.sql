-- Countries numbered in code order.
with c as (select * from country_list)
select row_number() over (order by code) as id, code, name as display_name, continent.name as continent from c
