"""Runnable jobs with the standard parameters, and the suite that runs them all."""
