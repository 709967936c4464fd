-- Lines, units and line revenue per track over all lines as given.
select track_id, count(*) as line_count, cast(sum(quantity) as bigint) as units,
       cast(sum(quantity * unit_price) as decimal(38,2)) as revenue
from invoice_line group by track_id
