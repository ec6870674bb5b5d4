-- uses: routed_matches
SELECT format, match_id, match_type, season FROM routed_matches
