-- Each customer's tracks tied for the lowest line revenue.
with r as (
  select c.customer_id, c.first_name || ' ' || c.last_name as full_name, t.track_id, t.name as track_name,
         cast(sum(il.quantity * il.unit_price) as decimal(38,2)) as revenue
  from patron c join invoice i on i.customer_id = c.customer_id
  join invoice_line il on il.invoice_id = i.invoice_id join track t on t.track_id = il.track_id
  group by c.customer_id, c.first_name, c.last_name, t.track_id, t.name)
select full_name, track_name, revenue, cast(1 as bigint) as rnk from r
where revenue = (select min(r2.revenue) from r r2 where r2.customer_id = r.customer_id)
