-- uses: catalog_base
SELECT * FROM catalog
