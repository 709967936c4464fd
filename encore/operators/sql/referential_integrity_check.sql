-- Dangling and NULL references for every link between store tables.
select 'track' as child_table, 'album_id' as child_column, 'album' as parent_table, count(*) as child_rows,
       count(*) filter (where c.album_id is null) as null_refs, count(*) filter (where c.album_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.album_id is not null and p.k is null then c.album_id end) as orphan_ids
from track c left join (select distinct album_id as k from album) p on p.k = c.album_id
union all
select 'track' as child_table, 'genre_id' as child_column, 'genre' as parent_table, count(*) as child_rows,
       count(*) filter (where c.genre_id is null) as null_refs, count(*) filter (where c.genre_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.genre_id is not null and p.k is null then c.genre_id end) as orphan_ids
from track c left join (select distinct genre_id as k from genre) p on p.k = c.genre_id
union all
select 'track' as child_table, 'media_type_id' as child_column, 'media_type' as parent_table, count(*) as child_rows,
       count(*) filter (where c.media_type_id is null) as null_refs, count(*) filter (where c.media_type_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.media_type_id is not null and p.k is null then c.media_type_id end) as orphan_ids
from track c left join (select distinct media_type_id as k from media_type) p on p.k = c.media_type_id
union all
select 'album' as child_table, 'artist_id' as child_column, 'artist' as parent_table, count(*) as child_rows,
       count(*) filter (where c.artist_id is null) as null_refs, count(*) filter (where c.artist_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.artist_id is not null and p.k is null then c.artist_id end) as orphan_ids
from album c left join (select distinct artist_id as k from artist) p on p.k = c.artist_id
union all
select 'invoice' as child_table, 'customer_id' as child_column, 'patron' as parent_table, count(*) as child_rows,
       count(*) filter (where c.customer_id is null) as null_refs, count(*) filter (where c.customer_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.customer_id is not null and p.k is null then c.customer_id end) as orphan_ids
from invoice c left join (select distinct customer_id as k from patron) p on p.k = c.customer_id
union all
select 'invoice_line' as child_table, 'invoice_id' as child_column, 'invoice' as parent_table, count(*) as child_rows,
       count(*) filter (where c.invoice_id is null) as null_refs, count(*) filter (where c.invoice_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.invoice_id is not null and p.k is null then c.invoice_id end) as orphan_ids
from invoice_line c left join (select distinct invoice_id as k from invoice) p on p.k = c.invoice_id
union all
select 'invoice_line' as child_table, 'track_id' as child_column, 'track' as parent_table, count(*) as child_rows,
       count(*) filter (where c.track_id is null) as null_refs, count(*) filter (where c.track_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.track_id is not null and p.k is null then c.track_id end) as orphan_ids
from invoice_line c left join (select distinct track_id as k from track) p on p.k = c.track_id
union all
select 'playlist_track' as child_table, 'playlist_id' as child_column, 'playlist' as parent_table, count(*) as child_rows,
       count(*) filter (where c.playlist_id is null) as null_refs, count(*) filter (where c.playlist_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.playlist_id is not null and p.k is null then c.playlist_id end) as orphan_ids
from playlist_track c left join (select distinct playlist_id as k from playlist) p on p.k = c.playlist_id
union all
select 'playlist_track' as child_table, 'track_id' as child_column, 'track' as parent_table, count(*) as child_rows,
       count(*) filter (where c.track_id is null) as null_refs, count(*) filter (where c.track_id is not null and p.k is null) as orphan_refs,
       count(distinct case when c.track_id is not null and p.k is null then c.track_id end) as orphan_ids
from playlist_track c left join (select distinct track_id as k from track) p on p.k = c.track_id
