-- The current row of every stored product.
-- uses: typed_products
select * exclude (origin, preference) from typed_products where origin = 'stored' and preference = 1
