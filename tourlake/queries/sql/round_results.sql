WITH listed AS (
    SELECT raw_id, unnest(doc->'$.player.rounds[*]') AS played,
        generate_subscripts(doc->'$.player.rounds[*]', 1)::INTEGER AS entry_no
    FROM completed_records
), labelled AS (
    SELECT *, played->'roundId' AS number, played->'strokes' AS shots, played->>'scoreToPar' AS label FROM listed
)
SELECT raw_id, entry_no, org_id, season_year, tournament_id, tournament_name, player_id, player_name,
    played->>'courseName' AS course_name, TRY_CAST($XINT(number) AS INTEGER) AS round_no,
    TRY_CAST($XINT(shots) AS INTEGER) AS strokes, $SCORE(label) AS score_to_par
FROM primary_player_results JOIN labelled USING (raw_id)
