"""Recurring-revenue analytics on Spark: customer MRR, the monthly waterfall, cohorts, and supporting jobs."""

from revtide.months import Calendar
from revtide.plans.model import RevenueModel
from revtide.plans.run import run_model
from revtide.plans.views import register_views
from revtide.session import create_session

__all__ = ["Calendar", "RevenueModel", "create_session", "register_views", "run_model"]
