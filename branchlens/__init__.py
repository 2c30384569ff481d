"""branchlens: weekly learning-activity reports for the branches of a school,
as Spark DataFrame jobs.

From lesson visits, users, branches, tracks and roles it builds one activity
row per learner and day over a trailing range of weeks, and from that the
weekly branch summary, each learner's progress, chart data, trends and the
delivery manifest of the per-branch report files.
"""

from branchlens.params import ReportParams

__all__ = ["ReportParams"]
