"""Whole reports over the moderation tables of a data folder."""
