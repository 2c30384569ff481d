"""Declared schemas of the source tables.

Each source is read with exactly these columns and types; anything else in
the stored files is ignored, and a missing or differently typed column stops
the run (see ``branchlens.sources.tables``).
"""

from __future__ import annotations

from pyspark.sql.types import (DateType, IntegerType, LongType, StringType, StructField,
                               StructType)


def _schema(*cols: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in cols])


SOURCE_SCHEMAS: dict[str, StructType] = {
    # one row per lesson opened; the fact table
    "lessons_followup": _schema(
        ("userid_connect", LongType()), ("track_id_connect", LongType()),
        ("lesson_id_connect", LongType()), ("timestamp", LongType())),
    # one row per learner account; branch_id is the current branch
    "users_new": _schema(
        ("userid_connect", LongType()), ("firstname_eng", StringType()),
        ("lastname_eng", StringType()), ("email", StringType()),
        ("date_joined_lms", LongType()), ("branch_id", LongType())),
    # one row per lesson and its position in the track
    "lessons_mapping": _schema(
        ("lesson_id_connect", LongType()), ("serial_number", IntegerType())),
    # one row per recorded move of a learner out of a branch
    "branch_moves": _schema(
        ("move_id", LongType()), ("userid_connect", LongType()),
        ("from_branch_id", LongType()), ("moved_at", LongType())),
    # one row per sign-up form; a person may sign up again under another account
    "registrations": _schema(
        ("form_id", LongType()), ("userid_connect", LongType()),
        ("full_name", StringType()), ("birth_date", DateType())),
    # one row per change to an account's details, with the value it replaced
    "profile_changes": _schema(
        ("change_id", LongType()), ("userid_connect", LongType()), ("field", StringType()),
        ("old_value", StringType()), ("changed_at", LongType())),
    # one row per request of a learner to be removed from stored reports
    "erasure_requests": _schema(
        ("request_id", LongType()), ("userid_connect", LongType()), ("requested_at", LongType())),
    "branch": _schema(
        ("id", LongType()), ("short_name", StringType()),
        ("branch_type", IntegerType()), ("active", IntegerType())),
    "branch_types": _schema(("id", IntegerType()), ("branch_type", StringType())),
    # one row per track offering; track_name refers to track_name.id
    "tracks": _schema(
        ("track_id_connect", LongType()), ("track_name", LongType()),
        ("track_category", IntegerType()), ("track_type", IntegerType())),
    "track_name": _schema(("id", LongType()), ("track_name", StringType())),
    # the track each lesson belongs to; track_name refers to track_name.id
    "lesson_tracks": _schema(("lesson_id_connect", LongType()), ("track_name", LongType())),
    # one row per role grant; a user can hold several
    "mdl_role_assignments": _schema(
        ("userid", LongType()), ("roleid", LongType()), ("timemodified", LongType())),
    "mdl_role": _schema(("id", LongType()), ("shortname", StringType())),
    # the mailing directory: ids arrive as text and must be parsed
    "branch_directory": _schema(
        ("id", StringType()), ("branch_name", StringType()),
        ("branch_email", StringType()), ("branch_type", IntegerType())),
}

# Tables that stay small whatever the data volume, with an upper bound on
# their rows used before broadcasting them.
DIMENSION_ROW_BOUNDS: dict[str, int] = {
    "lessons_mapping": 1_000_000,
    "lesson_tracks": 1_000_000,
    "branch": 1_000_000,
    "branch_types": 100_000,
    "tracks": 1_000_000,
    "track_name": 1_000_000,
    "mdl_role": 100_000,
    "branch_directory": 1_000_000,
}

RELATIONAL_SOURCES: tuple[str, ...] = (
    "lessons_followup", "users_new", "lessons_mapping", "branch", "branch_types",
    "tracks", "track_name", "mdl_role_assignments", "mdl_role")

ALL_SOURCES: tuple[str, ...] = RELATIONAL_SOURCES + ("branch_directory",)
