"""The product pipeline: load API responses into the raw layer, stage the products and build the catalog mart."""
