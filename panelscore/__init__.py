"""Spark-native scoring of entity x indicator x year panels.

Reshapes a wide yearly panel into a long table, profiles it, classifies
indicators into pillars and directions, normalizes values against a baseline
period and rolls them up into pillar scores, composite scores, tiers and
dashboard views. Every step is a DataFrame transformation.
"""

__version__ = "0.1.0"
