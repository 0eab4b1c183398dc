-- uses: cs_scores, ck_scores, cs_smooth_scores
SELECT * FROM cs_scores NATURAL JOIN ck_scores NATURAL JOIN cs_smooth_scores
