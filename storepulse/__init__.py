"""Store-survey Net Promoter Score analytics on Spark DataFrames."""

from storepulse.config import NpsConfig

__all__ = ["NpsConfig"]
