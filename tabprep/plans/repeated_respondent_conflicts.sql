-- Respondents with more than one distinct line, and the answer columns that differ.
SELECT "Respondent", CAST(count(*) AS BIGINT) AS versions, min(received_at) AS first_received, max(received_at) AS last_received,
       list_filter([CASE WHEN count(DISTINCT "Hobby") > 1 OR (count("Hobby") > 0 AND count("Hobby") < count(*)) THEN 'Hobby' END, CASE WHEN count(DISTINCT "OpenSource") > 1 OR (count("OpenSource") > 0 AND count("OpenSource") < count(*)) THEN 'OpenSource' END, CASE WHEN count(DISTINCT "Country") > 1 OR (count("Country") > 0 AND count("Country") < count(*)) THEN 'Country' END, CASE WHEN count(DISTINCT "Student") > 1 OR (count("Student") > 0 AND count("Student") < count(*)) THEN 'Student' END, CASE WHEN count(DISTINCT "Employment") > 1 OR (count("Employment") > 0 AND count("Employment") < count(*)) THEN 'Employment' END, CASE WHEN count(DISTINCT "FormalEducation") > 1 OR (count("FormalEducation") > 0 AND count("FormalEducation") < count(*)) THEN 'FormalEducation' END, CASE WHEN count(DISTINCT "UndergradMajor") > 1 OR (count("UndergradMajor") > 0 AND count("UndergradMajor") < count(*)) THEN 'UndergradMajor' END, CASE WHEN count(DISTINCT "CompanySize") > 1 OR (count("CompanySize") > 0 AND count("CompanySize") < count(*)) THEN 'CompanySize' END, CASE WHEN count(DISTINCT "DevType") > 1 OR (count("DevType") > 0 AND count("DevType") < count(*)) THEN 'DevType' END, CASE WHEN count(DISTINCT "YearsCoding") > 1 OR (count("YearsCoding") > 0 AND count("YearsCoding") < count(*)) THEN 'YearsCoding' END, CASE WHEN count(DISTINCT "YearsCodingProf") > 1 OR (count("YearsCodingProf") > 0 AND count("YearsCodingProf") < count(*)) THEN 'YearsCodingProf' END, CASE WHEN count(DISTINCT "JobSatisfaction") > 1 OR (count("JobSatisfaction") > 0 AND count("JobSatisfaction") < count(*)) THEN 'JobSatisfaction' END, CASE WHEN count(DISTINCT "CareerSatisfaction") > 1 OR (count("CareerSatisfaction") > 0 AND count("CareerSatisfaction") < count(*)) THEN 'CareerSatisfaction' END, CASE WHEN count(DISTINCT "Currency") > 1 OR (count("Currency") > 0 AND count("Currency") < count(*)) THEN 'Currency' END, CASE WHEN count(DISTINCT "Salary") > 1 OR (count("Salary") > 0 AND count("Salary") < count(*)) THEN 'Salary' END, CASE WHEN count(DISTINCT "SalaryType") > 1 OR (count("SalaryType") > 0 AND count("SalaryType") < count(*)) THEN 'SalaryType' END, CASE WHEN count(DISTINCT "ConvertedSalary") > 1 OR (count("ConvertedSalary") > 0 AND count("ConvertedSalary") < count(*)) THEN 'ConvertedSalary' END, CASE WHEN count(DISTINCT "EducationTypes") > 1 OR (count("EducationTypes") > 0 AND count("EducationTypes") < count(*)) THEN 'EducationTypes' END, CASE WHEN count(DISTINCT "LanguageWorkedWith") > 1 OR (count("LanguageWorkedWith") > 0 AND count("LanguageWorkedWith") < count(*)) THEN 'LanguageWorkedWith' END, CASE WHEN count(DISTINCT "LanguageDesireNextYear") > 1 OR (count("LanguageDesireNextYear") > 0 AND count("LanguageDesireNextYear") < count(*)) THEN 'LanguageDesireNextYear' END, CASE WHEN count(DISTINCT "DatabaseWorkedWith") > 1 OR (count("DatabaseWorkedWith") > 0 AND count("DatabaseWorkedWith") < count(*)) THEN 'DatabaseWorkedWith' END, CASE WHEN count(DISTINCT "PlatformWorkedWith") > 1 OR (count("PlatformWorkedWith") > 0 AND count("PlatformWorkedWith") < count(*)) THEN 'PlatformWorkedWith' END, CASE WHEN count(DISTINCT "FrameworkWorkedWith") > 1 OR (count("FrameworkWorkedWith") > 0 AND count("FrameworkWorkedWith") < count(*)) THEN 'FrameworkWorkedWith' END, CASE WHEN count(DISTINCT "IDE") > 1 OR (count("IDE") > 0 AND count("IDE") < count(*)) THEN 'IDE' END, CASE WHEN count(DISTINCT "OperatingSystem") > 1 OR (count("OperatingSystem") > 0 AND count("OperatingSystem") < count(*)) THEN 'OperatingSystem' END, CASE WHEN count(DISTINCT "Gender") > 1 OR (count("Gender") > 0 AND count("Gender") < count(*)) THEN 'Gender' END, CASE WHEN count(DISTINCT "Age") > 1 OR (count("Age") > 0 AND count("Age") < count(*)) THEN 'Age' END], lambda x: x IS NOT NULL) AS changed_columns
FROM (SELECT DISTINCT * FROM survey_responses) GROUP BY "Respondent" HAVING count(*) > 1
