"""Features derived from a wearer's profile."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from wearily.catalog import FeatureOptions
from wearily.functions.json_text import document_value, parse_document


def birth_year(date_of_birth: Column) -> Column:
    """Extract the leading four-digit year of a date of birth, or null if there is none."""
    return F.when(
        date_of_birth.rlike(r"^\d{4}"), date_of_birth.substr(1, 4).try_cast("int")
    )


def age(date_of_birth: Column, year: int | None) -> Column:
    """Return the age reached in ``year`` (the current year if None), ignoring month and day."""
    return (F.year(F.current_date()) if year is None else F.lit(year)) - birth_year(
        date_of_birth
    )


def gender_code(gender: Column, plain_words: bool = False) -> Column:
    """Encode gender as 0 for a JSON array whose first element is "FEMALE", null for null, else 1.

    The deployed models were trained with this encoding, which maps the plain string FEMALE to 1.
    With ``plain_words`` it also maps to 0, quoted or not.
    """
    is_female = document_value(parse_document(gender), "string", "[0]") == "FEMALE"
    if plain_words:
        is_female = gender.isin("FEMALE", '"FEMALE"') | is_female
    return F.when(is_female, 0).when(gender.isNotNull(), 1)


def body_mass_index(weight_kg: Column, height_cm: Column) -> Column:
    """Compute BMI in kilograms per square metre, or null if the height is 0."""
    return F.try_divide(weight_kg, F.pow(height_cm / 100, 2))


def profile_measures(profile: Column, options: FeatureOptions) -> dict[str, Column]:
    """Build the five profile features from a struct of date_of_birth, gender, weight and height."""
    return {
        "age": age(profile["date_of_birth"], options.age_year),
        "gender": gender_code(profile["gender"], options.plain_gender),
        "weight": profile["weight"],
        "height": profile["height"],
        "bmi": body_mass_index(profile["weight"], profile["height"]),
    }


def age_band(years: Column) -> Column:
    """Return the age rounded down to a multiple of ten as a string, or ``unknown`` if null."""
    return F.coalesce(
        (years - F.pmod(years, F.lit(10))).cast("string"), F.lit("unknown")
    )
