-- Working columns after a CSV round trip: empty strings come back as NULL.
SELECT "Respondent", NULLIF("Country", '') AS "Country", NULLIF("DevType", '') AS "DevType", NULLIF("Employment", '') AS "Employment", NULLIF("YearsCoding", '') AS "YearsCoding", NULLIF("Age", '') AS "Age", NULLIF("Gender", '') AS "Gender", NULLIF("JobSatisfaction", '') AS "JobSatisfaction", NULLIF("UndergradMajor", '') AS "UndergradMajor", NULLIF("EducationTypes", '') AS "EducationTypes", NULLIF("LanguageWorkedWith", '') AS "LanguageWorkedWith", NULLIF("ConvertedSalary", '') AS "ConvertedSalary" FROM survey_responses
