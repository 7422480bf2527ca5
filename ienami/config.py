"""Business constants shared across jobs."""

from datetime import date

# Default reference date for relative reporting periods such as "today", "last month" and "last year".
AS_OF = date(2026, 1, 5)

# The latest year for which land prices, population data and a full year of sales are available.
CURRENT_YEAR = 2025

# Codes and names of the prefectures the brokerage serves: Saitama, Chiba, Tokyo, Kanagawa, Aichi, Osaka, Fukuoka.
PREFECTURE_NAMES = {
    "11": "埼玉県",
    "12": "千葉県",
    "13": "東京都",
    "14": "神奈川県",
    "23": "愛知県",
    "27": "大阪府",
    "40": "福岡県",
}
TARGET_PREFECTURES = tuple(PREFECTURE_NAMES)

# Property types.
HOUSE = "戸建"
APARTMENT = "マンション"

# Funnel stages: first response, viewing, application, won, lost.
FUNNEL_STAGES = ("反響", "内見", "申込", "成約", "失注")

# Property hazard types, in descending order of severity.
RED_ZONE = "レッドゾーン"
YELLOW_ZONE = "イエローゾーン"
FLOOD_ZONE = "浸水想定区域"
NO_HAZARD = "ハザードなし"

# The flood scenario used for hazard ratings: maximum expected rainfall.
MAX_FLOOD_SCENARIO = "想定最大規模"

# Access roles from most to least privileged, and the account group that grants each role.
ADMIN = "admin"
ANALYST = "analyst"
VIEWER = "viewer"
ROLE_GROUPS = {
    ADMIN: "brokerage_admins",
    ANALYST: "brokerage_analysts",
    VIEWER: "brokerage_viewers",
}
ROLES = tuple(ROLE_GROUPS)
