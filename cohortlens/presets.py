"""Business vocabulary shared by the reports.

The reports deliberately disagree in places (role labels, city catch-all
labels, country handling), so each report picks its own preset instead of one
global rule.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

DEFAULT_AS_OF = dt.date(2024, 6, 30)
PUBLISHED_DATES = (dt.date(2024, 5, 31), DEFAULT_AS_OF)

# The nine app events that count as a user being active on a day.
ACTIVITY_EVENTS = (
    "Session Concluded",
    "App Launched",
    "HOME_TAB_SCREEN_VIEW",
    "JOB_LIST_SCREEN_VIEW",
    "PREMIUM_BUTTON_CLICK",
    "NAVIGATION_BAR_LWT_BUTTON_CLICK",
    "PROFILE_TAB_SCREEN_VIEW",
    "WALLET_SCREEN_VIEW",
    "LWTS_SCREEN_TAB_ITEM",
)

# The one activity event that closes a session and carries its length.
SESSION_EVENT = "Session Concluded"

# Events about one brand-creator deal, in the order of the deal's life.
DEAL_EVENTS = (
    "SEND_LWT_OFFER__SUCCESS",
    "SEND_LWT_OFFER_ACCEPTED__SUCCESS",
    "ACCEPT_LWT_OFFER__SUCCESS",
    "DECLINE_LWT_OFFER__SUCCESS",
    "SEND_LWT_NEGOTIATION__SUCCESS",
    "SEND_LWT_APPLICATION__SUCCESS",
    "LWT_CHAT_SCREEN_TEXT_INPUT_SEND",
    "SEND_LWT_DRAFT__SUCCESS",
    "POST_DELIVERED__SUCCESS",
    "RECEIVE_PAID_LWT__SUCCESS",
)

# Deal-screen view event; it is tracked but is not a move in a deal thread.
DEAL_DETAIL_VIEW = "LWT_DETAIL_SCREEN_VIEW"

# Deal stages followed by the deal funnel.
OFFER_EVENT = "SEND_LWT_OFFER__SUCCESS"
ACCEPT_EVENT = "ACCEPT_LWT_OFFER__SUCCESS"
DRAFT_EVENT = "SEND_LWT_DRAFT__SUCCESS"
DELIVERED_EVENT = "POST_DELIVERED__SUCCESS"
PAID_EVENT = "RECEIVE_PAID_LWT__SUCCESS"

# Default advertising events for the ads dashboard.
AD_EVENTS = ("AD_IMPRESSION",)

# Role codes of users.role_id.
ROLE_CREATOR = 1
ROLE_BRAND = 2
ROLE_CREATOR_OTHER = 3
ROLE_STAFF = 4
CREATOR_ROLES = (ROLE_CREATOR, ROLE_CREATOR_OTHER)
KNOWN_ROLES = (1, 2, 3, 4)

# Follower tiers: (label, lowest follower count), from the top down.
FOLLOWER_TIERS = (
    ("Mega", 1_000_000),
    ("Macro", 500_000),
    ("Mid", 100_000),
    ("Micro", 10_000),
    ("Nano", 0),
)
NO_SOCIAL_TIER = "No Social Media verified"

# Cities folded into the home metro area. "CoralGables" is written without a
# space on purpose: it is the spelling the metro rule matches.
METRO_CITIES = ("Miami", "Miami Beach", "Doral", "Hialeah", "Homestead", "CoralGables")
METRO_LABEL = "Miami-Dade County"

# Spellings of the home country.
HOME_COUNTRY_ALIASES = ("United States", "USA")
HOME_COUNTRY_LABEL = "USA"

# Gender labels and the trimmed, lower-cased free-text answers that map to them.
GENDER_SYNONYMS = (
    ("Female", ("female", "trans femme", "femboy", "femenino")),
    ("Male", ("male", "man", "masculino")),
    ("Non-binary", ("non binary", "non-binary", "no binarix", "nonbinary", "gender fluid",
                    "no binary", "fluid", "nb", "no binario")),
)
GENDER_OTHER = "Other"

# Payment id prefixes: brand charges and creator transfers.
BRAND_FEE_PREFIXES = ("ch", "py", "pi")
CREATOR_FEE_PREFIXES = ("tr",)

# The responsiveness log starts here.
RESPONSE_LOG_START = "2024-01-01 00:00:00"
ECHO_SECONDS = 2


@dataclass(frozen=True)
class SegmentPreset:
    """How a report names cities outside the metro and which roles it keeps."""

    other_city: str = "Other City"
    roles: tuple[int, ...] = CREATOR_ROLES


RETENTION = SegmentPreset(other_city="Other City", roles=CREATOR_ROLES)
LTV = SegmentPreset(other_city="Other City", roles=(1, 2, 3))
RESPONSIVENESS_OTHER_CITY = "Other cities"
RESPONSIVENESS_OTHER_COUNTRY = "Other Countries"


@dataclass(frozen=True)
class RoleLabels:
    """Role code to label, with a label for everything else."""

    mapping: tuple[tuple[int, str], ...] = field(default_factory=tuple)
    default: str | None = None


# Cohort reports: brands and the two kinds of creator.
COHORT_ROLE_LABELS = RoleLabels(((2, "brand"), (1, "creator"), (3, "creator")), None)
# Deal threads: only role 1 counts as an influencer; role 3 is "Other".
THREAD_ROLE_LABELS = RoleLabels(((1, "Influencer"), (2, "Brand")), "Other")
