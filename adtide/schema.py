"""The ad log's fixed 85-column layout, identity namespaces and tag codes.

The upstream log is positional: each line carries these fields in this order.
Only three column types occur: strings, 32-bit ints and doubles.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 85 log fields in upstream order, with their type code (s string, i int, d double).
AD_LOG_FIELDS: list[tuple[str, str]] = [
    ("sessionid", "s"), ("advertisersid", "i"), ("adorderid", "i"), ("adcreativeid", "i"),
    ("adplatformproviderid", "i"), ("sdkversion", "s"), ("adplatformkey", "s"),
    ("putinmodeltype", "i"), ("requestmode", "i"), ("adprice", "d"), ("adppprice", "d"),
    ("requestdate", "s"), ("ip", "s"), ("appid", "s"), ("appname", "s"), ("uuid", "s"),
    ("device", "s"), ("client", "i"), ("osversion", "s"), ("density", "s"), ("pw", "i"),
    ("ph", "i"), ("long", "s"), ("lat", "s"), ("provincename", "s"), ("cityname", "s"),
    ("ispid", "i"), ("ispname", "s"), ("networkmannerid", "i"), ("networkmannername", "s"),
    ("iseffective", "i"), ("isbilling", "i"), ("adspacetype", "i"), ("adspacetypename", "s"),
    ("devicetype", "i"), ("processnode", "i"), ("apptype", "i"), ("district", "s"),
    ("paymode", "i"), ("isbid", "i"), ("bidprice", "d"), ("winprice", "d"), ("iswin", "i"),
    ("cur", "s"), ("rate", "d"), ("cnywinprice", "d"), ("imei", "s"), ("mac", "s"),
    ("idfa", "s"), ("openudid", "s"), ("androidid", "s"), ("rtbprovince", "s"),
    ("rtbcity", "s"), ("rtbdistrict", "s"), ("rtbstreet", "s"), ("storeurl", "s"),
    ("realip", "s"), ("isqualityapp", "i"), ("bidfloor", "d"), ("aw", "i"), ("ah", "i"),
    ("imeimd5", "s"), ("macmd5", "s"), ("idfamd5", "s"), ("openudidmd5", "s"),
    ("androididmd5", "s"), ("imeisha1", "s"), ("macsha1", "s"), ("idfasha1", "s"),
    ("openudidsha1", "s"), ("androididsha1", "s"), ("uuidunknow", "s"), ("userid", "s"),
    ("iptype", "i"), ("initbidprice", "d"), ("adpayment", "d"), ("agentrate", "d"),
    ("lomarkrate", "d"), ("adxrate", "d"), ("title", "s"), ("keywords", "s"), ("tagid", "s"),
    ("callbackdate", "s"), ("channelid", "s"), ("mediatype", "i"),
]

_TYPES = {"s": T.StringType(), "i": T.IntegerType(), "d": T.DoubleType()}

AD_LOG_SCHEMA = T.StructType([T.StructField(n, _TYPES[t], True) for n, t in AD_LOG_FIELDS])
AD_LOG_COLUMNS = [n for n, _ in AD_LOG_FIELDS]
NUMERIC_COLUMNS = [n for n, t in AD_LOG_FIELDS if t != "s"]
FIELD_COUNT = len(AD_LOG_FIELDS)

# Device-ID columns in priority order with the prefix that names their namespace:
# raw IDs first, then their MD5 forms, then their SHA-1 forms.
ID_COLUMNS: list[tuple[str, str]] = [
    ("imei", "IM:"), ("mac", "MC:"), ("idfa", "ID:"), ("openudid", "OD:"), ("androidid", "AOD:"),
    ("imeimd5", "IMM:"), ("macmd5", "MCM:"), ("idfamd5", "IDM:"), ("openudidmd5", "ODM:"),
    ("androididmd5", "AODM:"),
    ("imeisha1", "IMS:"), ("macsha1", "MCS:"), ("idfasha1", "IDS:"), ("openudidsha1", "ODS:"),
    ("androididsha1", "AODS:"),
]

# Device tag codes: OS by client code, network by name, carrier by name; the last code is "other".
CLIENT_TAGS = [(1, "D00010001"), (2, "D00010002"), (3, "D00010003")]
CLIENT_OTHER_TAG = "D00010004"
NETWORK_TAGS = [("WIFI", "D00020001"), ("4G", "D00020002"), ("3G", "D00020003"), ("2G", "D00020004")]
NETWORK_OTHER_TAG = "D00020005"
CARRIER_TAGS = [("移动", "D00030001"), ("联通", "D00030002"), ("电信", "D00030003")]
CARRIER_OTHER_TAG = "D00030004"

# Report labels: OS codes 1-3 and device types 1-2; anything else reads "other" (其他).
CLIENT_LABELS = [(1, "android"), (2, "ios"), (3, "wp")]
DEVICE_TYPE_LABELS = [(1, "手机"), (2, "平板")]
OTHER_LABEL = "其他"
# Report name for an app whose name is blank and whose ID the dictionary lacks.
UNKNOWN_APP = "unknow"

# Service-area box for geocoding, inclusive: longitude 73..136, latitude 3..54.
BOX_LONG = (73.0, 136.0)
BOX_LAT = (3.0, 54.0)
