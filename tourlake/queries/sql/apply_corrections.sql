SELECT feed, org_id, season_year, tournament_id, response_id, previous_row_count, row_count, visible_rows,
    earlier.winners AS winners_before, later.winners AS winners_after,
    (SELECT amount = 1 FROM $WITH(backfilled_rebuild, backfill_decisions=corrected_responses)
        WHERE measure = 'published') AS published
FROM corrected_responses
JOIN (
    SELECT feed, org_id, season_year, tournament_id, count(*) AS visible_rows FROM corrected_entry_rows GROUP BY ALL
) USING (feed, org_id, season_year, tournament_id)
LEFT JOIN event_winners earlier USING (org_id, season_year, tournament_id)
LEFT JOIN $WITH(event_winners, entry_rows=corrected_entry_rows) later USING (org_id, season_year, tournament_id)
