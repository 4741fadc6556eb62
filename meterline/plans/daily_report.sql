-- Daily report over the readings table, in DuckDB SQL: one row per home and
-- day with a full reading or an admitted water row.
WITH r AS (
    SELECT DISTINCT ON (home_id, seq)
        home_id, seq, timeday, th1, th2, hvac1, hvac2, miac1, miac2, etot, mov1, w1, wtot
    FROM readings
),
g AS (
    SELECT *,
        lag(timeday) OVER (PARTITION BY home_id ORDER BY seq) - timeday AS gap,
        DATE '1970-01-01' + CAST(floor(timeday / 86400) AS INTEGER) AS day,
        coalesce(th1, 0) > 0 AS is_full
    FROM r
),
a AS (
    SELECT *, coalesce(gap <= 172800, false) AS is_admitted FROM g
),
d AS (
    SELECT home_id, day,
        avg(CASE WHEN is_full THEN coalesce(th1, 0) END) AS avgTh1,
        avg(CASE WHEN is_full THEN coalesce(th2, 0) END) AS avgTh2,
        CAST(sum(CASE WHEN is_full THEN coalesce(hvac1, 0) END) AS DOUBLE) AS sumHvac1,
        CAST(sum(CASE WHEN is_full THEN coalesce(hvac2, 0) END) AS DOUBLE) AS sumHvac2,
        CAST(sum(CASE WHEN is_full THEN coalesce(miac1, 0) END) AS DOUBLE) AS sumMiac1,
        CAST(sum(CASE WHEN is_full THEN coalesce(miac2, 0) END) AS DOUBLE) AS sumMiac2,
        CAST(CASE WHEN bool_or(is_full) THEN greatest(max(CASE WHEN is_full THEN coalesce(etot, 0) END), -1) END AS DOUBLE) AS maxEtot,
        CAST(sum(CASE WHEN is_full THEN coalesce(mov1, 0) END) AS DOUBLE) AS sumMov1,
        CAST(sum(CASE WHEN is_admitted THEN CAST(coalesce(w1, 0) AS DECIMAL(24, 6)) END) AS DOUBLE) AS sumW1,
        CAST(CASE WHEN bool_or(is_full) THEN greatest(max(CASE WHEN is_full THEN coalesce(wtot, 0) END), -1) END AS DOUBLE) AS maxWtot
    FROM a
    GROUP BY home_id, day
    HAVING bool_or(is_full OR is_admitted)
),
m AS (
    SELECT *,
        CASE WHEN maxEtot IS NOT NULL THEN coalesce(maxEtot - last_value(maxEtot IGNORE NULLS) OVER (
            PARTITION BY home_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS diffMaxEtot,
        CASE WHEN maxWtot IS NOT NULL THEN coalesce(maxWtot - last_value(maxWtot IGNORE NULLS) OVER (
            PARTITION BY home_id ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) END AS diffMaxWtot
    FROM d
)
SELECT home_id, day, avgTh1, avgTh2, sumHvac1, sumHvac2, sumMiac1, sumMiac2, maxEtot, sumMov1,
    sumW1, maxWtot, diffMaxEtot, diffMaxWtot,
    diffMaxWtot - sumW1 AS aggDiffWto_DayW1,
    diffMaxEtot - (sumHvac1 + sumHvac2 + sumMiac1 + sumMiac2) AS aggDayEtot_Hvac_Miac
FROM m
