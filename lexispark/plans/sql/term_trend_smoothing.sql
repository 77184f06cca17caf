-- LOESS (degree 2, tricube, span 0.75) of each chosen term's yearly share, solved by Cramer's rule
-- on moments centred at each point.
WITH dated AS (SELECT TRY_CAST(regexp_extract(document, '\d+') AS INTEGER) AS year, term, count FROM speech_terms),
d AS (SELECT * FROM dated WHERE year IS NOT NULL),
chosen AS (SELECT term FROM speech_terms GROUP BY term ORDER BY sum(count) DESC, term ASC LIMIT 6),
totals AS (SELECT year, sum(count) AS year_total FROM d GROUP BY year),
tc AS (SELECT year, term, sum(count) AS c FROM d WHERE term IN (SELECT term FROM chosen) GROUP BY ALL),
pts AS (SELECT t.year, ch.term, coalesce(tc.c, 0) / t.year_total AS share
        FROM totals t CROSS JOIN chosen ch LEFT JOIN tc ON tc.year = t.year AND tc.term = ch.term),
m AS (SELECT term, count(*) AS m FROM pts GROUP BY term),
pairs AS (SELECT a.term, a.year AS x0, b.year AS x, b.share AS y, abs(b.year - a.year)::DOUBLE AS dist,
                 row_number() OVER (PARTITION BY a.term, a.year ORDER BY abs(b.year - a.year)) AS k
          FROM pts a JOIN pts b ON a.term = b.term),
h AS (SELECT p.term, p.x0, p.dist AS h, floor(0.75 * m.m) AS q FROM pairs p JOIN m USING (term) WHERE p.k = floor(0.75 * m.m) AND floor(0.75 * m.m) >= 3),
wt AS (SELECT p.term, p.x0, (p.x - p.x0)::DOUBLE AS dx, p.y, p.x,
              CASE WHEN p.dist < h.h THEN pow(1 - pow(p.dist / h.h, 3), 3) ELSE 0 END AS w
       FROM pairs p JOIN h USING (term, x0) WHERE h.h > 0),
mom AS (SELECT term, x0, sum(w) AS s0, sum(w*dx) AS s1, sum(w*dx*dx) AS s2, sum(w*dx*dx*dx) AS s3, sum(w*dx*dx*dx*dx) AS s4,
               sum(w*y) AS t0, sum(w*y*dx) AS t1, sum(w*y*dx*dx) AS t2, count(DISTINCT CASE WHEN w > 0 THEN x END) AS used
        FROM wt GROUP BY term, x0),
fit AS (SELECT term, x0,
          CASE WHEN used >= 3 THEN
            (t0*(s2*s4 - s3*s3) - s1*(t1*s4 - s3*t2) + s2*(t1*s3 - s2*t2))
            / (s0*(s2*s4 - s3*s3) - s1*(s1*s4 - s3*s2) + s2*(s1*s3 - s2*s2)) END AS fitted
        FROM mom)
SELECT p.year, p.term, p.share, f.fitted
FROM pts p LEFT JOIN fit f ON f.term = p.term AND f.x0 = p.year
