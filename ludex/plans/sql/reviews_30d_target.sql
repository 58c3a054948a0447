-- uses: catalog_base, launch_base
SELECT * FROM target
