SELECT * FROM result_checkpoints WHERE season_year IN ('2023', '2025', '2026')
