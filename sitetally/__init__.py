"""Cost control for construction project portfolios, built on PySpark."""

from sitetally.ledgers import Ledgers
from sitetally.settings import Settings

__all__ = ["Ledgers", "Settings"]
