WITH cells AS (
    SELECT cell_name, power, performance, area FROM ${cell_figures} WHERE power + performance + area IS NOT NULL
)
SELECT * FROM cells AS c
WHERE NOT EXISTS (
    SELECT 1 FROM cells AS rival
    WHERE rival.power <= c.power AND rival.area <= c.area AND rival.performance >= c.performance
        AND (rival.power < c.power OR rival.area < c.area OR rival.performance > c.performance)
)
