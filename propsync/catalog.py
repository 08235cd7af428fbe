"""The four property-management tables the sync keeps.

The column lists are the target database definitions: column name, type, maximum length,
the source field that fills it (``-`` for a column the sync never fills), and rules
(``key``, ``required``, ``default_false`` for a checkbox default, ``default_now`` for a
current-timestamp default).  Source field names are case-sensitive.
"""

from __future__ import annotations

from .spec import ForeignKey, TableSpec, parse_columns

# accounts: persons, owner companies and service providers (101 columns, 78 synced).
ACCOUNT_COLUMNS = """
id                                        string         18   Id                                       key
name                                      string         255  Name                                     required
salutation                                string         40   Salutation                               -
first_name                                string         40   FirstName                                -
last_name                                 string         80   LastName                                 -
middle_name                               string         40   MiddleName                               -
suffix                                    string         40   Suffix                                   -
account_number                            string         40   -                                        -
account_site                              string         80   -                                        -
owner_id                                  string         18   OwnerId                                  required
record_type_id                            string         18   RecordTypeId                             -
parent_id                                 string         18   ParentId                                 -
account_balance                           decimal(18,0)  -    Account_Balance__c                       -
annual_revenue                            decimal(18,0)  -    -                                        -
person_email                              string         255  PersonEmail                              -
person_mobile_phone                       string         40   PersonMobilePhone                        -
person_home_phone                         string         40   PersonHomePhone                          -
person_other_phone                        string         40   PersonOtherPhone                         -
person_assistant_name                     string         40   -                                        -
person_assistant_phone                    string         40   PersonAssistantPhone                     -
phone                                     string         40   Phone                                    -
email__c                                  string         255  Email__c                                 -
email_2__pc                               string         255  Email_2__pc                              -
email_2__c                                string         255  Email_2__c                               -
mobile_phone__c                           string         40   Mobile_phone__c                          -
other_mobile_phone__pc                    string         40   Other_mobile_phone__pc                   -
other_phone__c                            string         40   Other_phone__c                           -
fax                                       string         40   Fax                                      -
website                                   string         255  Website                                  -
billing_street                            string         -    BillingStreet                            -
billing_city                              string         100  BillingCity                              -
billing_state                             string         100  BillingState                             -
billing_postal_code                       string         20   BillingPostalCode                        -
billing_country                           string         100  BillingCountry                           -
billing_latitude                          decimal(10,7)  -    BillingLatitude                          -
billing_longitude                         decimal(10,7)  -    BillingLongitude                         -
shipping_street                           string         -    ShippingStreet                           -
shipping_city                             string         100  ShippingCity                             -
shipping_state                            string         100  ShippingState                            -
shipping_postal_code                      string         20   ShippingPostalCode                       -
shipping_country                          string         100  ShippingCountry                          -
shipping_latitude                         decimal(10,7)  -    ShippingLatitude                         -
shipping_longitude                        decimal(10,7)  -    ShippingLongitude                        -
person_mailing_street                     string         -    PersonMailingStreet                      -
person_mailing_city                       string         100  PersonMailingCity                        -
person_mailing_state                      string         100  PersonMailingState                       -
person_mailing_postal_code                string         20   PersonMailingPostalCode                  -
person_mailing_country                    string         100  PersonMailingCountry                     -
person_mailing_latitude                   decimal(10,7)  -    PersonMailingLatitude                    -
person_mailing_longitude                  decimal(10,7)  -    PersonMailingLongitude                   -
person_other_street                       string         -    -                                        -
person_other_city                         string         100  -                                        -
person_other_state                        string         100  -                                        -
person_other_postal_code                  string         20   -                                        -
person_other_country                      string         100  -                                        -
person_other_latitude                     decimal(10,7)  -    -                                        -
person_other_longitude                    decimal(10,7)  -    -                                        -
account_source                            string         100  AccountSource                            -
industry                                  string         100  Industry                                 -
ownership                                 string         100  -                                        -
rating                                    string         50   -                                        -
type                                      string         100  -                                        -
person_lead_source                        string         100  -                                        -
person_gender_identity                    string         50   -                                        -
person_pronouns                           string         50   -                                        -
contact_import_sourc__pc                  string         100  Contact_import_sourc__pc                 -
account_type__c                           string         -    Account_type__c                          -
contacttype__pc                           string         -    Contacttype__pc                          -
person_birthdate                          date           -    PersonBirthdate                          -
person_title                              string         80   PersonTitle                              -
person_department                         string         80   PersonDepartment                         -
person_do_not_call                        boolean        -    -                                        default_false
person_has_opted_out_of_email             boolean        -    -                                        default_false
person_has_opted_out_of_fax               boolean        -    -                                        default_false
is_customer_portal                        boolean        -    IsCustomerPortal                         default_false
number_of_employees                       int            -    NumberOfEmployees                        -
sic                                       string         20   -                                        -
sic_desc                                  string         80   SicDesc                                  -
ticker_symbol                             string         20   -                                        -
bankverbindung_iban__c                    string         40   Bankverbindung_IBAN__c                   -
freistellungs_bescheinigung__c            string         10   Freistellungs_bescheinigung__c           -
inside_id__pc                             string         40   Inside_ID__pc                            -
community_user_id__pc                     string         20   Community_user_ID__pc                    -
default_community_userid__c               string         50   Default_community_userID__c              -
community_user_calculation__c             int            -    Community_user_calculation__c            -
created_by_auto_flow__c                   int            -    Created_by_auto_flow__c                  -
person_individual_id                      string         18   PersonIndividualId                       -
person_reports_to_id                      string         18   PersonReportsToId                        -
flowtoolkit__latest_form_submission__c    string         18   FlowToolKit__Latest_Form_Submission__c   -
flowtoolkit__latest_form_submission__pc   string         18   FlowToolKit__Latest_Form_Submission__pc  -
novumstate_campaign__pc                   string         18   Novumstate_campaign__pc                  -
description                               string         -    Description                              -
tier                                      string         2    -                                        -
jigsaw                                    string         20   Jigsaw                                   -
source_system_identifier                  string         85   SourceSystemIdentifier                   -
created_by_id                             string         18   CreatedById                              required
created_date                              timestamp_ntz  -    CreatedDate                              required default_now
last_modified_by_id                       string         18   LastModifiedById                         required
last_modified_date                        timestamp_ntz  -    LastModifiedDate                         required default_now
person_last_cu_request_date               timestamp_ntz  -    PersonLastCURequestDate                  -
person_last_cu_update_date                timestamp_ntz  -    PersonLastCUUpdateDate                   -
"""

# objekts: buildings (69 columns, 65 synced).
OBJEKT_COLUMNS = """
id                                        string         18   Id                                       key
name                                      string         80   Name                                     required
objekt_id__c                              string         20   Objekt_ID__c                             -
address_street                            string         -    Address__Street__s                       -
address_city                              string         100  Address__City__s                         -
address_state                             string         100  Address__StateCode__s                    -
address_postal_code                       string         20   Address__PostalCode__s                   -
address_country                           string         100  Address__CountryCode__s                  -
address_latitude                          decimal(10,7)  -    Address__Latitude__s                     -
address_longitude                         decimal(10,7)  -    Address__Longitude__s                    -
anzahl_we__c                              int            -    Anzahl_WE__c                             -
anzahl_gew__c                             int            -    Anzahl_Gew__c                            -
anzahl_stellplaz__c                       int            -    Anzahl_Stellplaz__c                      -
number_of_other_unit_types__c             int            -    Number_of_other_unit_types__c            -
apartment_unit__c                         int            -    Apartment_unit__c                        -
gewerbeeinheiten__c                       int            -    Gewerbeeinheiten__c                      -
stellplatze__c                            int            -    Stellplatze__c                           -
total_vertrage__c                         int            -    -                                        -
in_management_this_year__c                int            -    In_management_this_year__c               -
in_management_next_year__c                int            -    In_management_next_year__c               -
vertragsende_letzter_sev_vertrag__c       date           -    Vertragsende_letzter_SEV_Vertrag__c      -
verwaltervertragsende__c                  date           -    Verwaltervertragsende__c                 -
difference_we__c                          int            -    Difference_WE__c                         -
difference_gew__c                         int            -    Difference_GEw__c                        -
different_stellplatz__c                   int            -    Different_stellplatz__c                  -
total_houses_and_offices__c               int            -    Total_houses_and_offices__c              -
wohn_gewerbeeinheiten__c                  int            -    Wohn_Gewerbeeinheiten__c                 -
check_today_with_last_sev_date__c         boolean        -    Check_today_with_last_SEV_date__c        -
check_today_with_last_vertrage_date__c    boolean        -    Check_today_with_last_vertrage_date__c   -
city_group__c                             string         100  City_group__c                            -
management_level__c                       string         100  Management_level__c                      -
property_manager__c                       string         255  Property_manager__c                      -
verwaltungsstatus__c                      string         100  Verwaltungsstatus__c                     -
id_name__c                                string         255  ID_Name__c                               -
view_link__c                              string         -    view_link__c                             -
eigentumer__c                             string         18   Eigentumer__c                            -
eigentumer2__c                            string         18   -                                        -
hausmeister__c                            string         18   Hausmeister__c                           -
hausreinigung__c                          string         18   Hausreinigung__c                         -
elektro__c                                string         18   Elektro__c                               -
heizung_sanitar__c                        string         18   Heizung_Sanitar__c                       -
messdienstleister__c                      string         18   Messdienstleister__c                     -
schlusseldienst__c                        string         18   Schlusseldienst__c                       -
versicherungsmakler__c                    string         18   Versicherungsmakler__c                   -
wasserschadenbehebung__c                  string         18   Wasserschadenbehebung__c                 -
winterdienst__c                           string         18   Winterdienst__c                          -
management_companyold__c                  string         18   Management_companyold__c                 -
hausverwaltung__c                         string         18   Hausverwaltung__c                        -
objektbuchhalter__c                       string         18   Objektbuchhalter__c                      -
owner_id                                  string         18   OwnerId                                  required
contract_origin_objekt__c                 string         100  Contract_origin_objekt__c                -
name_system__c                            string         100  Name_system__c                           -
priority__c                               string         50   Priority__c                              -
type_weg_mv__c                            string         50   Type_WEG_MV__c                           -
objekt_emailaddress__c                    string         255  Objekt_emailaddress__c                   -
owners_emails__c                          string         -    Owners_emails__c                         -
tenants_emails__c                         string         -    Tenants_emails__c                        -
advisory_board_emails__c                  string         -    -                                        -
picture__c                                string         255  Picture__c                               -
letzte_abrechnung__c                      string         -    Letzte_Abrechnung__c                     -
allgemeine_hinweise__c                    string         -    Allgemeine_Hinweise__c                   -
status_objektbuchhaltung__c               string         -    Status_Objektbuchhaltung__c              -
checked_and_confirmed__c                  boolean        -    Checked_and_confirmed__c                 default_false
not_included_in_reports__c                boolean        -    -                                        default_false
impower__c                                string         255  Impower__c                               -
created_by_id                             string         18   CreatedById                              required
created_date                              timestamp_ntz  -    CreatedDate                              required default_now
last_modified_by_id                       string         18   LastModifiedById                         required
last_modified_date                        timestamp_ntz  -    LastModifiedDate                         required default_now
"""

# units: flats, shops and parking spaces of a building (22 columns, 21 synced).
UNIT_COLUMNS = """
id                                        string         18   Id                                       key
name                                      string         80   Name                                     required
description__c                            string         80   Description__c                           -
objekt__c                                 string         18   Objekt__c                                required
type_of_unit__c                           string         50   Type_of_unit__c                          -
bauart__c                                 string         50   Bauart__c                                -
wohnflache__c                             decimal(5,2)   -    Wohnflache__c                            -
heizflache__c                             decimal(5,2)   -    Heizflache__c                            -
accounting_id__c                          string         20   AccountingID__c                          -
impower_unit_id__c                        string         99   Impower_Unit_ID__c                       -
count_active_sev_contracts__c             int            -    Count_active_SEV_contracts__c            -
count_vertrage__c                         int            -    Count_vertrage__c                        -
last_vertrag_start_date__c                date           -    Last_vertrag_start_date__c               -
last_vertrage_end_date__c                 date           -    Last_vertrage_end_date__c                -
oldeigentumer__c                          string         18   -                                        -
objekt_text__c                            string         255  Objekt_text__c                           -
owner_note__c                             string         200  Owner_note__c                            -
trigger__c                                int            -    Trigger__c                               -
created_by_id                             string         18   CreatedById                              required
created_date                              timestamp_ntz  -    CreatedDate                              required default_now
last_modified_by_id                       string         18   LastModifiedById                         required
last_modified_date                        timestamp_ntz  -    LastModifiedDate                         required default_now
"""

# owner_relationships: ownership periods linking an owner account to a unit (15 columns).
OWNER_RELATIONSHIP_COLUMNS = """
id                                        string         18   Id                                       key
name                                      string         80   Name                                     required
owner__c                                  string         18   Owner__c                                 -
unit__c                                   string         18   Unit__c                                  -
parent_objekt__c                          string         18   Parent_Objekt__c                         -
owner_id                                  string         18   OwnerId                                  required
start_date__c                             date           -    Start_date__c                            -
end_date__c                               date           -    End_date__c                              -
active__c                                 boolean        -    Active__c                                -
haus_unit_description__c                  string         255  Haus_unit_description__c                 -
objekt_name__c                            string         255  Objekt_name__c                           -
created_by_id                             string         18   CreatedById                              required
created_date                              timestamp_ntz  -    CreatedDate                              required default_now
last_modified_by_id                       string         18   LastModifiedById                         required
last_modified_date                        timestamp_ntz  -    LastModifiedDate                         required default_now
"""

# The twelve account role lookups of a building, in table order.
ROLE_COLUMNS = (
    "eigentumer__c",
    "eigentumer2__c",
    "hausmeister__c",
    "hausreinigung__c",
    "elektro__c",
    "heizung_sanitar__c",
    "messdienstleister__c",
    "schlusseldienst__c",
    "versicherungsmakler__c",
    "wasserschadenbehebung__c",
    "winterdienst__c",
    "management_companyold__c",
)

ACCOUNTS = TableSpec(
    name="accounts",
    object_type="Account",
    columns=parse_columns(ACCOUNT_COLUMNS),
    foreign_keys=(ForeignKey("parent_id", "accounts"),),
)

OBJEKTS = TableSpec(
    name="objekts",
    object_type="Objekt__c",
    columns=parse_columns(OBJEKT_COLUMNS),
    foreign_keys=tuple(ForeignKey(c, "accounts") for c in ROLE_COLUMNS),
)

UNITS = TableSpec(
    name="units",
    object_type="Hausunit__c",
    columns=parse_columns(UNIT_COLUMNS),
    foreign_keys=(ForeignKey("objekt__c", "objekts", cascade=True),),
)

OWNER_RELATIONSHIPS = TableSpec(
    name="owner_relationships",
    object_type="Beziehung_zur_Einheit__c",
    columns=parse_columns(OWNER_RELATIONSHIP_COLUMNS),
    foreign_keys=(
        ForeignKey("owner__c", "accounts"),
        ForeignKey("unit__c", "units", cascade=True),
        ForeignKey("parent_objekt__c", "objekts", cascade=True),
    ),
)

# Parents first: the order in which a sync loads the tables.
SPECS = (ACCOUNTS, OBJEKTS, UNITS, OWNER_RELATIONSHIPS)
BY_NAME = {s.name: s for s in SPECS}
BY_OBJECT = {s.object_type: s for s in SPECS}


def spec_for(name_or_object: str) -> TableSpec:
    """Look a spec up by table name or by source object name."""
    if name_or_object in BY_NAME:
        return BY_NAME[name_or_object]
    return BY_OBJECT[name_or_object]
