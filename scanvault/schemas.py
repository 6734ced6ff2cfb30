"""Declared schemas of the archive tables.

Every column is nullable; key rules are checked by ``operators.catalog.constraint_violations``.
Timestamps carry no zone (TIMESTAMP_NTZ).
"""

from __future__ import annotations

from pyspark.sql import types as T

S, I, L, D, B, TS = (T.StringType(), T.IntegerType(), T.LongType(), T.DoubleType(),
                     T.BinaryType(), T.TimestampNTZType())


def _struct(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, kind, True) for name, kind in fields])


# The 13 acquisition attributes of a series, typed as stored in the catalog.
ACQUISITION = [
    ("comments_on_radiation_dose", S), ("convolution_kernel", S), ("protocol_name", S),
    ("slice_thickness", D), ("number_of_slices", I), ("spacing_between_slices", D),
    ("kvp", D), ("detector_configuration", S), ("aice", S), ("aidr_3d_estd", S),
    ("patient_comments", S), ("scan_options", S), ("vol", B),
]

PATIENT_CATALOG = _struct(("patient_id", S), ("patient_name", S), ("patient_sex", S),
                          ("date_created", TS), ("date_modified", TS))

STUDY_CATALOG = _struct(("studyinstanceuid", S), ("studyid", S), ("patient_id", S),
                        ("study_datetime", TS), ("accession_number", S),
                        ("date_created", TS), ("date_modified", TS))

SERIES_CORE = [
    ("studyid", S), ("studyinstanceuid", S), ("seriesinstanceuid", S), ("series_datetime", TS),
    ("seriesnumber", I), ("modality", S), ("institutionname", S),
    ("institutionaldepartmentname", S), ("seriesdescription", S), ("bodypartexamined", S),
    ("numberofimages", I),
]

SERIES_CATALOG = _struct(("series_id", L), *SERIES_CORE, *ACQUISITION,
                         ("download_status", S), ("validation", S),
                         ("date_created", TS), ("date_modified", TS))

PATIENT_FEED = _struct(("seq", L), ("status", I), ("patient_id", S), ("patient_name", S),
                       ("patient_sex", S), ("received_at", TS))

STUDY_FEED = _struct(("seq", L), ("status", I), ("patient_id", S), ("studyinstanceuid", S),
                     ("study_date", S), ("study_time", S), ("studyid", S),
                     ("accession_number", S), ("received_at", TS))

SERIES_FEED = _struct(
    ("seq", L), ("status", I), ("studyinstanceuid", S), ("seriesinstanceuid", S),
    ("series_date", S), ("series_time", S), ("seriesnumber", S), ("modality", S),
    ("institutionname", S), ("institutionaldepartmentname", S), ("seriesdescription", S),
    ("bodypartexamined", S), ("numberofimages", S),
    *[(name, B if kind == B else S) for name, kind in ACQUISITION],
    ("received_at", TS),
)

SERVER_INSTANCES = _struct(
    ("sopinstanceuid", S), ("patient_id", S), ("patient_name", S), ("patient_sex", S),
    ("studyinstanceuid", S), ("study_date", S), ("study_time", S), ("studyid", S),
    ("accession_number", S), ("seriesinstanceuid", S), ("seriesnumber", I), ("modality", S),
    ("seriesdescription", S), ("bodypartexamined", S), ("sopclassuid", S),
    ("instancenumber", I), ("numberofframes", I), ("byte_size", L), ("acquired_at", TS),
)

STORED_FILES = _struct(
    ("path", S), ("patient_id", S), ("studyinstanceuid", S), ("seriesinstanceuid", S),
    ("sopinstanceuid", S), ("sopclassuid", S), ("seriesdescription", S),
    ("numberofframes", I), ("byte_size", L), ("modified_at", TS), ("error", S),
)

TRANSFER_LOG = _struct(("event_id", L), ("seriesinstanceuid", S), ("status", S), ("worker", S),
                       ("files_received", I), ("logged_at", TS))

FILE_LISTING = _struct(("path", S), ("byte_size", L), ("modified_at", TS))

TABLES: dict[str, T.StructType] = {
    "patient_catalog": PATIENT_CATALOG,
    "study_catalog": STUDY_CATALOG,
    "series_catalog": SERIES_CATALOG,
    "patient_feed": PATIENT_FEED,
    "study_feed": STUDY_FEED,
    "series_feed": SERIES_FEED,
    "server_instances": SERVER_INSTANCES,
    "stored_files": STORED_FILES,
    "transfer_log": TRANSFER_LOG,
    "archive_files": FILE_LISTING,
    "organized_files": FILE_LISTING,
}
