"""Business configuration: field lists, program codes and special ids.

Everything here is a parameter of the jobs; the defaults describe the
deployment the tables come from.
"""

from __future__ import annotations

from dataclasses import dataclass, field

# Profile attributes of a person, in payload order. Their uids come from the
# metadata rows of kind 'attribute' whose code is the field name.
ENTITY_ATTRIBUTES = ("first_name", "last_name", "user_id", "gender", "position", "phase", "is_sister")

# Data values of a grade event (elements coded LRN_<FIELD>), in payload order,
# with the type each is read back as. completion_status is mapped in the
# destination but the grades snapshot has no such column, so it is never sent.
GRADE_EVENT_FIELDS = (
    ("course_id", "long"),
    ("course_stage", "string"),
    ("module", "long"),
    ("score", "double"),
    ("category", "string"),
)
GRADE_ELEMENT_PREFIX = "LRN_"

# Data values of a course-enrollment event (elements coded CRS_<FIELD>).
COURSE_EVENT_FIELDS = (
    ("user_id", "long"),
    ("first_name", "string"),
    ("last_name", "string"),
    ("course_id", "long"),
    ("module", "long"),
    ("category", "string"),
    ("certificate_issued", "string"),
    ("completion_status", "string"),
)
COURSE_ELEMENT_PREFIX = "CRS_"

# Codes of the programs and option sets in the metadata.
LEARNING = "LEARNING"
COURSES = "COURSES"
SUPERVISION = "SUPERVISION"
MENTORSHIP = "MENTORSHIP"

# Courses in this category are tests of the platform, not real training.
TEST_CATEGORY_ID = 54
# Module type of a quiz on the learning platform.
QUIZ_MODULE_TYPE = 18

# Earliest event date and aggregate period loaded into reporting tables.
EVENTS_FROM = "2021-01-11"
AGGREGATES_FROM_PERIOD = "202001"

# Legacy default category option combos folded into the default combo.
LEGACY_COMBO_CODES = ("COC_01", "COC_02", "COC_03", "COC_04")
DEFAULT_COMBO_CODE = "COC_00"

# Who is named as having stored the data values that are sent.
STORED_BY = "healthsync"

# Envelope size of one import request.
BATCH_SIZE = 5000

IMPORT_MODES = ("VALIDATE", "COMMIT")
IMPORT_STRATEGIES = ("CREATE_AND_UPDATE", "CREATE", "UPDATE")
VALIDATION_MODES = ("FULL", "FAIL_FAST", "SKIP")


@dataclass(frozen=True)
class ImportOptions:
    """How the destination should treat one delivered batch."""

    mode: str = "COMMIT"
    strategy: str = "CREATE_AND_UPDATE"
    validation: str = "FULL"

    def __post_init__(self):
        if self.mode not in IMPORT_MODES:
            raise ValueError(f"import mode must be one of {IMPORT_MODES}")
        if self.strategy not in IMPORT_STRATEGIES:
            raise ValueError(f"import strategy must be one of {IMPORT_STRATEGIES}")
        if self.validation not in VALIDATION_MODES:
            raise ValueError(f"validation mode must be one of {VALIDATION_MODES}")


@dataclass(frozen=True)
class SyncConfig:
    """Parameters of the sync job."""

    learning_program: str = LEARNING
    courses_program: str = COURSES
    test_category_id: int = TEST_CATEGORY_ID
    options: ImportOptions = field(default_factory=ImportOptions)
