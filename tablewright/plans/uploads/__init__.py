"""Jobs that audit the landing folder and ingest its notes and solar meter readings."""

from tablewright.plans.uploads.files import (
    folder_listing,
    landing_file_audit,
    marked_note_pairs,
)
from tablewright.plans.uploads.meters import meter_file_ingest, meter_monthly_output

__all__ = [
    "folder_listing",
    "landing_file_audit",
    "marked_note_pairs",
    "meter_file_ingest",
    "meter_monthly_output",
]
