-- uses: catalog_base, launch_base, text_base
SELECT review_id, stripped, folded FROM folded
