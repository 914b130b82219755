"""Preparation of training text: language, copies, personal data, mixing and packing."""
