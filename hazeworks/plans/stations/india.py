"""Default state lookup rules for stations in India, used when no rules table is provided."""

from pyspark.sql import DataFrame, SparkSession

from hazeworks.schemas import STATE_RULES

# Maps station name keywords to states. Earlier entries take priority.
KEYWORD_STATES = {
    "delhi": "Delhi",
    "new delhi": "Delhi",
    "dwarka": "Delhi",
    "rohini": "Delhi",
    "mandir marg": "Delhi",
    "r k puram": "Delhi",
    "rk puram": "Delhi",
    "punjabi bagh": "Delhi",
    "anand vihar": "Delhi",
    "lodhi road": "Delhi",
    "ito": "Delhi",
    "ashok vihar": "Delhi",
    "jahangirpuri": "Delhi",
    "okhla": "Delhi",
    "bawana": "Delhi",
    "najafgarh": "Delhi",
    "narela": "Delhi",
    "vasant kunj": "Delhi",
    "jnu": "Delhi",
    "iit delhi": "Delhi",
    "nsut": "Delhi",
    "dtu": "Delhi",
    "igi airport": "Delhi",
    "mumbai": "Maharashtra",
    "navi mumbai": "Maharashtra",
    "thane": "Maharashtra",
    "pune": "Maharashtra",
    "nagpur": "Maharashtra",
    "nashik": "Maharashtra",
    "hyderabad": "Telangana",
    "bangalore": "Karnataka",
    "bengaluru": "Karnataka",
    "mysuru": "Karnataka",
    "chennai": "Tamil Nadu",
    "coimbatore": "Tamil Nadu",
    "kolkata": "West Bengal",
    "jaipur": "Rajasthan",
    "jodhpur": "Rajasthan",
    "udaipur": "Rajasthan",
    "lucknow": "Uttar Pradesh",
    "kanpur": "Uttar Pradesh",
    "agra": "Uttar Pradesh",
    "varanasi": "Uttar Pradesh",
    "noida": "Uttar Pradesh",
    "ghaziabad": "Uttar Pradesh",
    "patna": "Bihar",
    "ahmedabad": "Gujarat",
    "surat": "Gujarat",
    "vadodara": "Gujarat",
    "bhopal": "Madhya Pradesh",
    "indore": "Madhya Pradesh",
    "bhubaneswar": "Odisha",
    "visakhapatnam": "Andhra Pradesh",
    "vijayawada": "Andhra Pradesh",
    "kochi": "Kerala",
    "kochin": "Kerala",
    "thiruvananthapuram": "Kerala",
    "guwahati": "Assam",
    "chandigarh": "Chandigarh",
    "srinagar": "Jammu and Kashmir",
    "jammu": "Jammu and Kashmir",
    "dehradun": "Uttarakhand",
    "ranchi": "Jharkhand",
    "shimla": "Himachal Pradesh",
    "itanagar": "Arunachal Pradesh",
    "imphal": "Manipur",
    "agartala": "Tripura",
    "aizawl": "Mizoram",
    "kohima": "Nagaland",
    "gangtok": "Sikkim",
    "port blair": "Andaman and Nicobar Islands",
    "leh": "Ladakh",
}

# Maps city names to states.
CITY_STATES = {
    "Delhi": "Delhi",
    "New Delhi": "Delhi",
    "R K Puram": "Delhi",
    "Anand Vihar": "Delhi",
    "Mumbai": "Maharashtra",
    "Pune": "Maharashtra",
    "Nagpur": "Maharashtra",
    "Nashik": "Maharashtra",
    "Aurangabad": "Maharashtra",
    "Kolhapur": "Maharashtra",
    "Thane": "Maharashtra",
    "Navi Mumbai": "Maharashtra",
    "Solapur": "Maharashtra",
    "Bengaluru": "Karnataka",
    "Bangalore": "Karnataka",
    "Mysuru": "Karnataka",
    "Hubli": "Karnataka",
    "Belgaum": "Karnataka",
    "Chennai": "Tamil Nadu",
    "Coimbatore": "Tamil Nadu",
    "Madurai": "Tamil Nadu",
    "Salem": "Tamil Nadu",
    "Hyderabad": "Telangana",
    "Warangal": "Telangana",
    "Ahmedabad": "Gujarat",
    "Surat": "Gujarat",
    "Vadodara": "Gujarat",
    "Rajkot": "Gujarat",
    "Jaipur": "Rajasthan",
    "Jodhpur": "Rajasthan",
    "Udaipur": "Rajasthan",
    "Kota": "Rajasthan",
    "Kanpur": "Uttar Pradesh",
    "Lucknow": "Uttar Pradesh",
    "Agra": "Uttar Pradesh",
    "Noida": "Uttar Pradesh",
    "Varanasi": "Uttar Pradesh",
    "Ghaziabad": "Uttar Pradesh",
    "Kolkata": "West Bengal",
    "Howrah": "West Bengal",
    "Durgapur": "West Bengal",
    "Bhopal": "Madhya Pradesh",
    "Indore": "Madhya Pradesh",
    "Gwalior": "Madhya Pradesh",
    "Amritsar": "Punjab",
    "Ludhiana": "Punjab",
    "Jalandhar": "Punjab",
    "Gurugram": "Haryana",
    "Gurgaon": "Haryana",
    "Faridabad": "Haryana",
    "Panipat": "Haryana",
    "Patna": "Bihar",
    "Bhubaneswar": "Odisha",
    "Cuttack": "Odisha",
    "Guwahati": "Assam",
    "Kochi": "Kerala",
    "Thiruvananthapuram": "Kerala",
    "Kozhikode": "Kerala",
    "Raipur": "Chhattisgarh",
    "Ranchi": "Jharkhand",
    "Panaji": "Goa",
}


def state_rules(spark: SparkSession) -> DataFrame:
    """Build a prioritized rules DataFrame from the keyword and city mappings."""
    rules = [("keyword", *rule) for rule in KEYWORD_STATES.items()]
    rules += [("city", *rule) for rule in CITY_STATES.items()]
    return spark.createDataFrame(
        [(priority, *rule) for priority, rule in enumerate(rules, start=1)],
        STATE_RULES.ddl,
    )
