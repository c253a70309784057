"""Declared schemas of the input tables. Legacy tables keep their Dutch column names."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

TEXT = StringType()
BYTES = BinaryType()
DATE = DateType()
INT = IntegerType()
LONG = LongType()
MONEY = DecimalType(18, 2)
MONEY_TOTAL = DecimalType(28, 2)


def struct_of(**columns: DataType) -> StructType:
    """Build a schema of nullable columns, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


RELATIONS = struct_of(
    relatienr=TEXT,  # contact number
    tit=TEXT,  # title
    na2=TEXT,  # initials
    hisn=TEXT,  # surname particle
    na1=TEXT,  # surname
    voornaam=TEXT,  # first name
    tav=TEXT,  # attention line
    inforegel=TEXT,  # remark
    ad1=TEXT,  # street
    huisnr=TEXT,  # house number
    pos=TEXT,  # postcode
    pla=TEXT,  # city
    lan=TEXT,  # country code
    cod=TEXT,  # concatenated three-character codes
    bdat=DATE,  # created date
    mutd=DATE,  # modified date
    opc=TEXT,  # code of the editing user
)

RELATION_ATTRIBUTES = struct_of(
    relatienr=TEXT,
    sleutelcd=TEXT,  # attribute type: TN phone, EA e-mail address, IB bank account
    sleutelwrd=TEXT,  # value
    informatie=TEXT,  # owner of the value
    codebalk=TEXT,  # phone type: TEL, MOB or FAX
    volgnummer=INT,  # slot number
    generiek=INT,  # 1 for a generic entry
)

CODE_BOOK = struct_of(tabelnr=TEXT, waarde=TEXT, omschrijv=TEXT)

RECODES = struct_of(map_name=TEXT, old_value=TEXT, new_value=TEXT)

NOTE_HEADERS = struct_of(
    bestnummer=TEXT,  # note file number
    sleutel=TEXT,  # three-letter owner type followed by the owner's number
    opc=TEXT,
    bdat=DATE,
    mutd=DATE,
)

NOTE_ARCHIVES = struct_of(archive_name=TEXT, zip_bytes=BYTES)

AGREEMENTS = struct_of(
    relatienr=TEXT,
    p01n=TEXT,  # ledger account
    p04=DATE,  # start date
    p07=INT,  # months between collections
    p08=MONEY,  # amount
    tekendatum=DATE,  # signature date
    vervalper=TEXT,  # next due period, YYMM
    banknummer=TEXT,  # IBAN
    omschrijv=TEXT,
    verwijderd=INT,  # 1 if deleted
)

POSTINGS = struct_of(
    dagboek=TEXT,  # journal
    boekdatum=DATE,  # booking date
    boekstuk=TEXT,
    rekening=TEXT,  # ledger account
    kostenpl=TEXT,
    deb_cred=TEXT,  # D debit, C credit
    currency=TEXT,
    bedrag=MONEY,  # amount
    bedragvv=MONEY,
    omschrijv=TEXT,  # description
    document=TEXT,
    doc_regel=TEXT,  # line number within the document
    periode=TEXT,
    subadmin=TEXT,
    verwerkt=TEXT,
    autoboek=TEXT,
    doc_totaal=TEXT,
    tot_deb=TEXT,  # the document's debit total as entered
    tot_cre=TEXT,  # the document's credit total as entered
    opc=TEXT,
    bdat=DATE,
    mutd=DATE,
    tijd=TEXT,
    relatienr=TEXT,
    project=TEXT,
    aant_dr=TEXT,
    fondsboek=TEXT,
    banknummer=TEXT,
    bankinfo=TEXT,  # bank text, often ending in a payment reference
    factuurgrp=TEXT,
    bewerking=TEXT,
    betaalwyze=TEXT,  # payment method
    bankcode=TEXT,
    storno=TEXT,  # J for a reversed direct debit
)

# Maps posting columns to the names that the CRM's contribution importer expects.
CONTRIBUTION_COLUMN_MAPPING = {
    "dagboek": "payment_instrument",
    "boekdatum": "receive_date",
    "rekening": "financial_type",
    "bedrag": "total_amount",
    "omschrijv": "note",
    "relatienr": "contribution_contact_id",
}

CONTRIBUTIONS = struct_of(
    **{
        CONTRIBUTION_COLUMN_MAPPING.get(field.name, field.name): field.dataType
        for field in POSTINGS
    }
    | {"contribution_contact_id": LONG}
)

# Line items of a bank mutation, each with an amount and a ledger account.
MUTATION_LINES = ArrayType(struct_of(bedraginvoer=TEXT, tegenrekeningcode=TEXT))

BANK_MUTATIONS = struct_of(
    mutation_id=LONG,
    soort=TEXT,  # money received or spent
    datum=TEXT,  # local time
    omschrijving=TEXT,  # description
    mutatieregels=struct_of(cmutatielistregel=MUTATION_LINES),
)

CRM_CONTACTS = struct_of(
    id=LONG,
    contact_type=TEXT,
    display_name=TEXT,
    address_owner_id=LONG,
    created_date=DATE,
    modified_date=DATE,
)

CRM_LOG = struct_of(
    id=LONG,
    entity_table=TEXT,
    entity_id=LONG,
    data=TEXT,
    modified_id=LONG,
    modified_date=DATE,
)

CRM_PHONES = struct_of(
    id=LONG, contact_id=LONG, phone=TEXT, phone_type_id=INT, is_primary=INT
)

# Names of the legacy users, keyed by each user's contact id.
EDITORS = struct_of(
    contact_id=LONG, first_name=TEXT, particle=TEXT, last_name=TEXT, initials=TEXT
)

MUTATION_CAMPAIGNS = struct_of(mutation_id=LONG, campaign_id=LONG)

# Payer accounts as stored in the CRM's banking module.
BANK_ACCOUNT_NAMES = struct_of(account_id=LONG, iban=TEXT, name_id=LONG)

# Enrichment tables. Jobs use them only if they are present in the input folder.
OPTIONAL_TABLES = {
    "editors": EDITORS,
    "mutation_campaigns": MUTATION_CAMPAIGNS,
    "bank_account_names": BANK_ACCOUNT_NAMES,
}

TABLES = {
    "relations": RELATIONS,
    "relation_attributes": RELATION_ATTRIBUTES,
    "code_book": CODE_BOOK,
    "recodes": RECODES,
    "note_headers": NOTE_HEADERS,
    "note_archives": NOTE_ARCHIVES,
    "agreements": AGREEMENTS,
    "postings": POSTINGS,
    "bank_mutations": BANK_MUTATIONS,
    "crm_contacts": CRM_CONTACTS,
    "crm_log": CRM_LOG,
    "crm_phones": CRM_PHONES,
    **OPTIONAL_TABLES,
}
