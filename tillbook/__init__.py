"""Payment and revenue analytics for a crypto payment processor, on Apache Spark."""

from tillbook.plans.models import Models
from tillbook.settings import Settings
from tillbook.sources.tables import Location, Sources
from tillbook.storage.published import PublishedTable

__all__ = ["Location", "Models", "PublishedTable", "Settings", "Sources"]
