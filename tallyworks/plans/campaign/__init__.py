"""Savings account telemarketing campaign: data cleaning, descriptive analysis and subscription prediction."""
