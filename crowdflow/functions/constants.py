"""Values that the live alert tables and dashboards depend on.

They must stay exactly as written: downstream readers match alert levels and
messages as text.
"""

# Alert level labels: red ("red alert") above the alert limit, yellow
# ("congested") above the warning limit.
RED = "红色警戒"
YELLOW = "黄色拥堵"

# Limits used when an area has no usable row in the limits table.
DEFAULT_WARNING = 99999
DEFAULT_ALERT = 999999

# The fixed inline mapping of the original alert view: area -> (warning, alert).
INLINE_LIMITS = {
    "好莱坞大道": (100, 120),
    "哈利波特的魔法世界": (180, 200),
    "小黄人乐园": (120, 150),
    "侏罗纪世界大冒险": (250, 300),
    "变形金刚基地": (220, 250),
}

# Seed rows of the limits table: area, comfort, warning, alert.
SEED_THRESHOLDS = [
    ("好莱坞大道", 80, 100, 120),
    ("哈利波特的魔法世界", 150, 180, 200),
    ("小黄人乐园", 100, 120, 150),
    ("侏罗纪世界大冒险", 200, 250, 300),
    ("变形金刚基地", 180, 220, 250),
]

# Pieces of the alert message template:
# 【{level}】区域: {area}, 当前人数: {n}, 已超过阈值: {limit}人, 请相关人员注意！
MESSAGE_PARTS = ("【", "】区域: ", ", 当前人数: ", ", 已超过阈值: ", "人, 请相关人员注意！")

# Wire format of event timestamps: UTC, milliseconds, no zone suffix.
WIRE_TIME_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSS"

# Tolerated disorder of the event stream.
LATE_AFTER = "5 seconds"
# Rows exactly 5 s behind still count, but Spark drops rows at the watermark, so it trails by one more millisecond.
WATERMARK_DELAY = "5001 milliseconds"
