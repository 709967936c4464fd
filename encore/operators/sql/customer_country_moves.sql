-- Customers billed in at least two non-NULL countries, with first and last billing country.
with i as (select * from invoice where billing_country is not null),
o as (select customer_id, billing_country, invoice_date,
             row_number() over (partition by customer_id order by invoice_date, invoice_id) as r1,
             row_number() over (partition by customer_id order by invoice_date desc, invoice_id desc) as r2
      from i),
c as (select customer_id, count(distinct billing_country) as n, min(invoice_date) as fd, max(invoice_date) as ld
      from i group by customer_id)
select c.customer_id, c.n as countries, a.billing_country as first_country, c.fd as first_date,
       b.billing_country as last_country, c.ld as last_date
from c join o a on a.customer_id = c.customer_id and a.r1 = 1
join o b on b.customer_id = c.customer_id and b.r2 = 1
where c.n >= 2
