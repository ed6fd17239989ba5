"""The reporting model: named measures that can be grouped and filtered by any attribute of the star schema."""

from hiremart.model.attributes import ATTRIBUTES, HIERARCHIES
from hiremart.model.measures import FUNNEL_METRICS, MEASURES
from hiremart.model.selection import Model, open_model
from hiremart.model.summary import drill, summarise

__all__ = [
    "ATTRIBUTES",
    "FUNNEL_METRICS",
    "HIERARCHIES",
    "MEASURES",
    "Model",
    "drill",
    "open_model",
    "summarise",
]
