-- Each post as it was last fetched.
-- uses: cleaned_deliveries
SELECT * FROM cleaned_deliveries
QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY fetched_at DESC) = 1
