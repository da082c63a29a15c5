"""Product and customer relationships derived from the review graph.

A product's *audience* is the set of customers who reviewed it. The data can be heavily skewed (a shared account may
appear in most audiences), so no job generates all product pairs per customer or all customer pairs per product.
"""
