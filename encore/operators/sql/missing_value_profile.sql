-- NULL counts and shares for every column of the ten store tables.
select 'genre' as table_name, 'genre_id' as column_name, count(*) as row_count,
       count(*) - count("genre_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("genre_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from genre
union all
select 'genre' as table_name, 'name' as column_name, count(*) as row_count,
       count(*) - count("name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from genre
union all
select 'media_type' as table_name, 'media_type_id' as column_name, count(*) as row_count,
       count(*) - count("media_type_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("media_type_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from media_type
union all
select 'media_type' as table_name, 'name' as column_name, count(*) as row_count,
       count(*) - count("name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from media_type
union all
select 'artist' as table_name, 'artist_id' as column_name, count(*) as row_count,
       count(*) - count("artist_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("artist_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from artist
union all
select 'artist' as table_name, 'name' as column_name, count(*) as row_count,
       count(*) - count("name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from artist
union all
select 'album' as table_name, 'album_id' as column_name, count(*) as row_count,
       count(*) - count("album_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("album_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from album
union all
select 'album' as table_name, 'title' as column_name, count(*) as row_count,
       count(*) - count("title") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("title")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from album
union all
select 'album' as table_name, 'artist_id' as column_name, count(*) as row_count,
       count(*) - count("artist_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("artist_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from album
union all
select 'track' as table_name, 'track_id' as column_name, count(*) as row_count,
       count(*) - count("track_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("track_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'name' as column_name, count(*) as row_count,
       count(*) - count("name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'album_id' as column_name, count(*) as row_count,
       count(*) - count("album_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("album_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'media_type_id' as column_name, count(*) as row_count,
       count(*) - count("media_type_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("media_type_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'genre_id' as column_name, count(*) as row_count,
       count(*) - count("genre_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("genre_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'composer' as column_name, count(*) as row_count,
       count(*) - count("composer") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("composer")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'milliseconds' as column_name, count(*) as row_count,
       count(*) - count("milliseconds") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("milliseconds")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'bytes' as column_name, count(*) as row_count,
       count(*) - count("bytes") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("bytes")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'track' as table_name, 'unit_price' as column_name, count(*) as row_count,
       count(*) - count("unit_price") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("unit_price")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from track
union all
select 'playlist' as table_name, 'playlist_id' as column_name, count(*) as row_count,
       count(*) - count("playlist_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("playlist_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from playlist
union all
select 'playlist' as table_name, 'name' as column_name, count(*) as row_count,
       count(*) - count("name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from playlist
union all
select 'playlist_track' as table_name, 'playlist_id' as column_name, count(*) as row_count,
       count(*) - count("playlist_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("playlist_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from playlist_track
union all
select 'playlist_track' as table_name, 'track_id' as column_name, count(*) as row_count,
       count(*) - count("track_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("track_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from playlist_track
union all
select 'patron' as table_name, 'customer_id' as column_name, count(*) as row_count,
       count(*) - count("customer_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("customer_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'first_name' as column_name, count(*) as row_count,
       count(*) - count("first_name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("first_name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'last_name' as column_name, count(*) as row_count,
       count(*) - count("last_name") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("last_name")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'company' as column_name, count(*) as row_count,
       count(*) - count("company") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("company")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'address' as column_name, count(*) as row_count,
       count(*) - count("address") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("address")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'city' as column_name, count(*) as row_count,
       count(*) - count("city") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("city")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'state' as column_name, count(*) as row_count,
       count(*) - count("state") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("state")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'country' as column_name, count(*) as row_count,
       count(*) - count("country") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("country")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'postal_code' as column_name, count(*) as row_count,
       count(*) - count("postal_code") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("postal_code")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'phone' as column_name, count(*) as row_count,
       count(*) - count("phone") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("phone")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'patron' as table_name, 'email' as column_name, count(*) as row_count,
       count(*) - count("email") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("email")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from patron
union all
select 'invoice' as table_name, 'invoice_id' as column_name, count(*) as row_count,
       count(*) - count("invoice_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("invoice_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'customer_id' as column_name, count(*) as row_count,
       count(*) - count("customer_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("customer_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'invoice_date' as column_name, count(*) as row_count,
       count(*) - count("invoice_date") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("invoice_date")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'billing_address' as column_name, count(*) as row_count,
       count(*) - count("billing_address") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("billing_address")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'billing_city' as column_name, count(*) as row_count,
       count(*) - count("billing_city") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("billing_city")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'billing_state' as column_name, count(*) as row_count,
       count(*) - count("billing_state") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("billing_state")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'billing_country' as column_name, count(*) as row_count,
       count(*) - count("billing_country") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("billing_country")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'billing_postal_code' as column_name, count(*) as row_count,
       count(*) - count("billing_postal_code") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("billing_postal_code")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice' as table_name, 'total' as column_name, count(*) as row_count,
       count(*) - count("total") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("total")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice
union all
select 'invoice_line' as table_name, 'invoice_line_id' as column_name, count(*) as row_count,
       count(*) - count("invoice_line_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("invoice_line_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice_line
union all
select 'invoice_line' as table_name, 'invoice_id' as column_name, count(*) as row_count,
       count(*) - count("invoice_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("invoice_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice_line
union all
select 'invoice_line' as table_name, 'track_id' as column_name, count(*) as row_count,
       count(*) - count("track_id") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("track_id")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice_line
union all
select 'invoice_line' as table_name, 'unit_price' as column_name, count(*) as row_count,
       count(*) - count("unit_price") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("unit_price")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice_line
union all
select 'invoice_line' as table_name, 'quantity' as column_name, count(*) as row_count,
       count(*) - count("quantity") as null_count,
       case when count(*) = 0 then 0.0 else cast((2 * 10000 * (count(*) - count("quantity")) + count(*)) // (2 * count(*)) as double) / 100 end as null_percent
from invoice_line
