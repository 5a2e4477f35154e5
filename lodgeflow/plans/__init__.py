"""The warehouse's layers as DataFrame plans: raw, bronze, silver, star, marts and analyses."""
