-- Each post of the landed pages as it was last delivered.
-- uses: cleaned_page_deliveries
SELECT * FROM cleaned_page_deliveries
QUALIFY row_number() OVER (PARTITION BY id_tweet ORDER BY page_id DESC, item_no DESC) = 1
