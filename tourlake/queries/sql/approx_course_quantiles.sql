SELECT course_name, count(*) AS rounds_scored,
    list(strokes ORDER BY strokes)[(count(*) + 9) // 10] AS p10_strokes,
    list(strokes ORDER BY strokes)[(count(*) + 1) // 2] AS p50_strokes,
    list(strokes ORDER BY strokes)[(9 * count(*) + 9) // 10] AS p90_strokes
FROM round_results
WHERE course_name IS NOT NULL AND strokes IS NOT NULL
GROUP BY course_name
HAVING rounds_scored >= 50
