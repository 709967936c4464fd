-- Per customer: invoices with lines, tenure in complete months + 1, frequency (4 dp), basket and spend (2 dp).
with b as (select i.invoice_id, i.customer_id, i.invoice_date, i.billing_country, i.total, l.n
            from invoice i join (select invoice_id, count(*) as n from invoice_line group by invoice_id) l
            on l.invoice_id = i.invoice_id),
h as (select customer_id, count(*) as cnt, min(invoice_date) as f, max(invoice_date) as l, sum(n) as lines,
             cast(sum(total) * 100 as hugeint) as cents from b group by customer_id),
t as (select *, date_diff('month', f, l) - case when day(l) < day(f) or (day(l) = day(f) and cast(l as time) < cast(f as time)) then 1 else 0 end + 1 as tenure from h)
select customer_id, cnt as invoice_count, f as first_purchase, l as last_purchase, cast(tenure as bigint) as tenure,
       cast((2 * cnt * 10000 + tenure) // (2 * tenure) as double) / 10000 as frequency,
       cast((2 * lines * 100 + cnt) // (2 * cnt) as double) / 100 as avg_basket_size,
       cast((2 * cents + cnt) // (2 * cnt) as double) / 100 as avg_amount
from t
