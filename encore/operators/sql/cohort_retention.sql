-- Share of each first-purchase month's customers who bought again in each later month.
with b as (select distinct customer_id, year(invoice_date) * 12 + month(invoice_date) - 1 as m from invoice),
     c as (select customer_id, min(m) as cohort from b group by 1),
     size as (select cohort, count(*) as cohort_size from c group by 1),
     grid as (select cohort, cohort_size, unnest(generate_series(0, (select max(m) from b) - cohort)) as months_since from size),
     active as (select cohort, m - cohort as months_since, count(*) as n from b join c using (customer_id) group by 1, 2)
select cast(cohort // 12 as int) as cohort_year, cast(cohort % 12 + 1 as int) as cohort_month,
       cast(months_since as int) as months_since, cohort_size, coalesce(n, 0) as active_customers,
       cast(((coalesce(n, 0) * 20000 + cohort_size) // (2 * cohort_size)) as double) / 100 as retention_percent
from grid left join active using (cohort, months_since)
