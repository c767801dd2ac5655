"""Favourite colours: user counts per colour and their changes over time."""
