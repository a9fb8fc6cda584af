"""Code lists, labels and sentinel values of the master table.

These values are part of the output: downstream reports and dashboards match on their exact
spelling (including 'AMENDMENTED' and the 'OTHER' / 'OTHERS' pair), so they are kept as data
here and every function that uses them takes them as overridable parameters.
"""

from __future__ import annotations

# Years kept in the master table, both ends included.
FIRST_YEAR = 2013
LAST_YEAR = 2025

# Sentinels that replace NULL, per column.
MEMO_CODE_MISSING = "I"
MEMO_TEXT_MISSING = "Unknown"
OTHER_ID_MISSING = "Individual"
EMPLOYMENT_MISSING = "Unknown"  # employer and occupation
IDENTITY_MISSING = "UNIDENTIFIED"  # name and city
ZIP_MISSING = "ANONYMOUS"
ELECTION_YEAR_MISSING = "UNKNOWN"
COMMITTEE_PARTY_MISSING = "UNRECOGNIZE"
PARTY_MARKER_REPLACEMENT = "UNDEFINED"
CANDIDATE_PARTY_MISSING = "UNDEFINED"
ENTITY_MISSING = "UNDISCOVERED"
STATE_OTHER = "OTHER / UNKNOWN"
REPORT_OTHER = "OTHER"
BUCKET_OTHER = "OTHERS"

# Amendment indicator codes and their labels.
AMENDMENT_LABELS = {"N": "NEW", "A": "AMENDMENTED", "T": "TERMINATE"}

# Entity type codes and their labels.
ENTITY_LABELS = {
    "CCM": "CANDIDATE COMMITTEE",
    "COM": "COMMITTEE",
    "IND": "INDIVIDUAL",
    "ORG": "ORGANIZATION",
    "PAC": "POLITICAL ACTION COMMITTEE",
    "PTY": "PARTY ORGANIZATION",
    "CAN": "CANDIDATE",
}
ENTITY_KEPT = ["INDIVIDUAL", "CANDIDATE", "POLITICAL ACTION COMMITTEE"]

# Report types filed before and after an election.
PRE_ELECTION_REPORTS = ["12P", "12G", "12C", "12R", "12S"]
POST_ELECTION_REPORTS = ["30G", "30P", "30D", "30R", "30S", "60D"]
PRE_ELECTION = "PRE-ELECTION"
POST_ELECTION = "POST-ELECTION"

# Election type by the first letter of the primary-general indicator.
ELECTION_TYPE_LABELS = {
    "P": "Primary",
    "G": "General",
    "R": "Runoff",
    "S": "Special",
    "C": "Convention",
    "E": "Recount",
    "O": "Other",
}
ELECTION_TYPE_KEPT = ["Primary", "General", "Runoff", "Special"]

# Committee parties kept by the party bucket.
PARTY_KEPT = ["REP", "DEM", "IND", "DFL"]

# Contributor state codes and their upper-case names: the 50 states by postal code, then
# districts and territories, freely associated states, armed forces, and unknown markers.
# 'U*' is the literal two-character code, not a pattern.
STATE_NAMES = {
    "AL": "ALABAMA",
    "AK": "ALASKA",
    "AZ": "ARIZONA",
    "AR": "ARKANSAS",
    "CA": "CALIFORNIA",
    "CO": "COLORADO",
    "CT": "CONNECTICUT",
    "DE": "DELAWARE",
    "FL": "FLORIDA",
    "GA": "GEORGIA",
    "HI": "HAWAII",
    "ID": "IDAHO",
    "IL": "ILLINOIS",
    "IN": "INDIANA",
    "IA": "IOWA",
    "KS": "KANSAS",
    "KY": "KENTUCKY",
    "LA": "LOUISIANA",
    "ME": "MAINE",
    "MD": "MARYLAND",
    "MA": "MASSACHUSETTS",
    "MI": "MICHIGAN",
    "MN": "MINNESOTA",
    "MS": "MISSISSIPPI",
    "MO": "MISSOURI",
    "MT": "MONTANA",
    "NE": "NEBRASKA",
    "NV": "NEVADA",
    "NH": "NEW HAMPSHIRE",
    "NJ": "NEW JERSEY",
    "NM": "NEW MEXICO",
    "NY": "NEW YORK",
    "NC": "NORTH CAROLINA",
    "ND": "NORTH DAKOTA",
    "OH": "OHIO",
    "OK": "OKLAHOMA",
    "OR": "OREGON",
    "PA": "PENNSYLVANIA",
    "RI": "RHODE ISLAND",
    "SC": "SOUTH CAROLINA",
    "SD": "SOUTH DAKOTA",
    "TN": "TENNESSEE",
    "TX": "TEXAS",
    "UT": "UTAH",
    "VT": "VERMONT",
    "VA": "VIRGINIA",
    "WA": "WASHINGTON",
    "WV": "WEST VIRGINIA",
    "WI": "WISCONSIN",
    "WY": "WYOMING",
    "DC": "DISTRICT OF COLUMBIA",
    "PR": "PUERTO RICO",
    "VI": "U.S. VIRGIN ISLANDS",
    "GU": "GUAM",
    "AS": "AMERICAN SAMOA",
    "MP": "NORTHERN MARIANA ISLANDS",
    "UM": "U.S. MINOR OUTLYING ISLANDS",
    "FM": "FEDERATED STATES OF MICRONESIA",
    "MH": "MARSHALL ISLANDS",
    "PW": "PALAU",
    "AA": "ARMED FORCES AMERICAS",
    "AE": "ARMED FORCES EUROPE",
    "AP": "ARMED FORCES PACIFIC",
    "ZZ": "UNKNOWN / FOREIGN",
    "XX": "UNKNOWN",
    "U*": "UNKNOWN U.S. STATE",
}

# Transaction type of a contribution earmarked through a conduit committee.
EARMARK_CODES = ["15E"]

# Per-election limit on an individual's contributions to one candidate committee, in dollars.
PER_ELECTION_LIMIT = 3300.00
