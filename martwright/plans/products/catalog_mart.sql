-- Counts, prices and ratings per category of the stored products.
-- uses: catalogs
select * exclude (origin) from catalogs where origin = 'stored'
