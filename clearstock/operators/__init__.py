"""Relational building blocks: ledger, demand, sales, tiers, hierarchy and checks."""
