"""A PySpark data warehouse for a food-delivery marketplace.

Stages data from the order, bonus and courier systems, integrates it into a dimensional model, and
calculates restaurant and courier payouts.
"""
