-- Places gained and lost between consecutive laps, and net change, per driver and race.
WITH latest AS (
    SELECT * FROM lap_times l
    WHERE l.file_date = (SELECT max(x.file_date) FROM lap_times x WHERE x.raceId = l.raceId)
),
laps AS (
    SELECT raceId, driverId, lap, min(position) AS position, min(milliseconds) AS milliseconds,
           min(time) AS time
    FROM latest WHERE position IS NOT NULL AND milliseconds IS NOT NULL
    GROUP BY raceId, driverId, lap
),
steps AS (
    SELECT cur.raceId, cur.driverId, cur.position AS pos, prev.position AS prev_pos
    FROM laps cur JOIN laps prev
      ON prev.raceId = cur.raceId AND prev.driverId = cur.driverId AND prev.lap = cur.lap - 1
),
moves AS (
    SELECT raceId, driverId, count(*) FILTER (WHERE pos < prev_pos) AS gains,
           count(*) FILTER (WHERE pos > prev_pos) AS losses
    FROM steps GROUP BY raceId, driverId
),
ends AS (
    SELECT raceId, driverId, arg_min(position, lap) AS first_pos, arg_max(position, lap) AS last_pos
    FROM laps GROUP BY raceId, driverId
)
SELECT e.raceId AS race_id, e.driverId AS driver_id,
       CAST(coalesce(m.gains, 0) AS BIGINT) AS gains, CAST(coalesce(m.losses, 0) AS BIGINT) AS losses,
       CAST(e.first_pos - e.last_pos AS INTEGER) AS net
FROM ends e LEFT JOIN moves m ON m.raceId = e.raceId AND m.driverId = e.driverId
