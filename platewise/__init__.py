"""Swing-or-take analytics for pitch-by-pitch baseball data, on Apache Spark.

On every pitch, a batter either swings or takes. Platewise estimates the run value of each action, measures
the value lost by choosing the worse one, and builds models, rankings and scouting reports on that *regret*.
"""

__version__ = "0.1.0"
