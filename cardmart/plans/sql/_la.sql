SELECT DISTINCT Application_ID, Gender, Married, Dependents, Education, Self_Employed, Credit_History,
       Property_Area, Income, Application_Status
FROM loan_apps
