-- uses: films features scores
-- Films other than film 1 sharing at least one label with it.
SELECT s.b_id AS id FROM scores s WHERE s.a_id = 1 AND s.shares_label
