-- The working columns that exist, in requested order.
SELECT "Respondent", "Country", "DevType", "Employment", "YearsCoding", "Age", "Gender", "JobSatisfaction", "UndergradMajor", "EducationTypes", "LanguageWorkedWith", "ConvertedSalary" FROM survey_responses
