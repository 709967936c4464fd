-- Customers per segment who spent less in the latest year than in the year before.
with b as (select i.* from invoice i where exists (select 1 from invoice_line l where l.invoice_id = i.invoice_id)),
     h as (select customer_id, count(*) as n, sum(total) as s, min(invoice_date) as f, max(invoice_date) as e from b group by 1),
     t as (select *, (year(e) - year(f)) * 12 + month(e) - month(f) + 1
                     - case when day(e) < day(f) or (day(e) = day(f) and cast(e as time) < cast(f as time)) then 1 else 0 end as tenure from h),
     r as (select customer_id, (n * 20000 + tenure) // (2 * tenure) as freq,
                  (cast(s * 100 as bigint) * 2 + n) // (2 * n) as amount from t),
     g as (select customer_id,
                  case when freq * (select count(*) from r) >= (select sum(freq) from r) then 'High Frequency' else 'Low Frequency' end as freq_segment,
                  case when amount * (select count(*) from r) >= (select sum(amount) from r) then 'High Value' else 'Low Value' end as value_segment
           from r),
     e as (select cast(max(invoice_date) as date) as d from invoice),
     y as (select customer_id,
                  count(*) filter (where cast(invoice_date as date) <= d - interval 1 year) as bought,
                  coalesce(sum(total) filter (where cast(invoice_date as date) <= d - interval 1 year), 0) as earlier,
                  coalesce(sum(total) filter (where cast(invoice_date as date) > d - interval 1 year), 0) as latest
           from b, e where cast(invoice_date as date) > d - interval 2 year group by 1)
select freq_segment, value_segment, count(*) as total_customers, count(*) filter (where latest < earlier) as reduced_customers,
       cast((count(*) filter (where latest < earlier) * 20000 + count(*)) // (2 * count(*)) as double) / 100 as reduced_percent,
       sum(earlier) as earlier_spend, sum(latest) as latest_spend
from y join g using (customer_id) where bought > 0 group by 1, 2
