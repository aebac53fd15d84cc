-- By definition: all pairs of touching busy cells, followed as far as they lead.
WITH RECURSIVE starts AS (
    SELECT athlete_id, [floor(spot[1] * 1000)::INT, floor(spot[2] * 1000)::INT] AS cell
    FROM (SELECT athlete_id, TRY_CAST(TRY_CAST(start_latlng AS JSON) AS DOUBLE[]) AS spot FROM raw_activities)
    WHERE len(spot) = 2 AND abs(spot[1]) <= 90 AND abs(spot[2]) <= 180
), busy AS (
    SELECT cell FROM starts GROUP BY cell HAVING count(*) >= 3
), touching AS (
    SELECT one.cell, other.cell AS other_cell
    FROM busy AS one
    JOIN busy AS other ON abs(one.cell[1] - other.cell[1]) <= 1 AND abs(one.cell[2] - other.cell[2]) <= 1
), chains AS (
    FROM touching
    UNION
    SELECT chains.cell, touching.other_cell FROM chains JOIN touching ON chains.other_cell = touching.cell
)
SELECT place[1] AS cell_y, place[2] AS cell_x, count(DISTINCT cell) AS cell_count, count(*) AS activity_count,
       count(DISTINCT athlete_id) AS athlete_count
FROM (SELECT cell, min(other_cell) AS place FROM chains GROUP BY cell)
JOIN starts USING (cell)
GROUP BY place
