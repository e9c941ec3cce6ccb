-- Per changeset: distinct changes, publication time, arrival span, late and redelivered changes.
WITH per_change AS (
    SELECT seq, change_id, count(*) AS copies,
           bool_or(published_at IS NOT NULL AND received_at > published_at + INTERVAL 1 HOUR) AS late
    FROM changesets
    GROUP BY seq, change_id
), per_seq AS (
    SELECT seq, max(published_at) AS published_at, min(received_at) AS first_received, max(received_at) AS last_received
    FROM changesets
    GROUP BY seq
)
SELECT s.seq, count(*) AS changes, s.published_at, s.first_received, s.last_received,
       count(*) FILTER (WHERE c.late) AS late, count(*) FILTER (WHERE c.copies > 1) AS redelivered
FROM per_change c JOIN per_seq s USING (seq)
GROUP BY s.seq, s.published_at, s.first_received, s.last_received
