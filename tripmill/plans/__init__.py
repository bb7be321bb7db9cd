"""Batch jobs that move monthly data from the landing area to the warehouse."""
