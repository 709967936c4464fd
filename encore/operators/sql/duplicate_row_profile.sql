-- Rows, distinct keys, surplus rows and repeated keys of the three de-duplicated tables.
with k1 as (select count(*) as c from invoice_line group by invoice_id, track_id, unit_price, quantity),
k2 as (select count(*) as c from playlist group by name),
k3 as (select count(*) as c from playlist_track group by playlist_id, track_id)
select 'invoice_line' as table_name, cast(coalesce(sum(c), 0) as bigint) as row_count, count(*) as distinct_keys,
       cast(coalesce(sum(c), 0) - count(*) as bigint) as duplicate_rows, count(*) filter (where c > 1) as duplicate_groups from k1
union all
select 'playlist', cast(coalesce(sum(c), 0) as bigint), count(*), cast(coalesce(sum(c), 0) - count(*) as bigint),
       count(*) filter (where c > 1) from k2
union all
select 'playlist_track', cast(coalesce(sum(c), 0) as bigint), count(*), cast(coalesce(sum(c), 0) - count(*) as bigint),
       count(*) filter (where c > 1) from k3
