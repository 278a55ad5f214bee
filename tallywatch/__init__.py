"""Payment monitoring on Spark: detect overspending accounts, maintain a data lake, report risk."""

from tallywatch.rule import STANDARD_RULE, Rule

__all__ = ["STANDARD_RULE", "Rule"]
