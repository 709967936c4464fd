-- Per playlist: distinct member tracks, those that ever sold, and the sold share.
with m as (select distinct playlist_id, track_id from playlist_track),
s as (select distinct track_id from invoice_line),
c as (select m.playlist_id, count(*) as tracks, count(s.track_id) as sold_tracks
      from m left join s on s.track_id = m.track_id group by m.playlist_id)
select c.playlist_id, p.name, c.tracks, c.sold_tracks,
       cast((2 * 10000 * c.sold_tracks + c.tracks) // (2 * c.tracks) as double) / 100 as sold_percent
from c left join playlist p on p.playlist_id = c.playlist_id
