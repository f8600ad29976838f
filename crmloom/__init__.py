"""CRM reporting on PySpark: forecast attribution, lead ownership and supporting data pipelines."""

from crmloom.functions.fiscal import FiscalYear
from crmloom.sources.stored import Crm
from crmloom.sources.tables import TableFolder

__all__ = ["Crm", "FiscalYear", "TableFolder"]
