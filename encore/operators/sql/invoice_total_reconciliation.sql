-- Invoices whose header total differs from the sum of their lines.
with l as (select invoice_id, sum(quantity * unit_price) as lt, count(*) as lc from invoice_line group by invoice_id)
select i.invoice_id, i.total, cast(coalesce(l.lt, 0) as decimal(38,2)) as line_total, coalesce(l.lc, 0) as line_count,
       cast(i.total - coalesce(l.lt, 0) as decimal(38,2)) as difference
from invoice i left join l on l.invoice_id = i.invoice_id
where i.total <> coalesce(l.lt, 0)
